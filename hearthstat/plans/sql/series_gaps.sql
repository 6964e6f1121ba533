-- uses: yearly_rent, yearly_homes
WITH known AS (
    SELECT 'rent' AS dataset, area, sub_area, year FROM yearly_rent
    UNION ALL
    SELECT dataset, area, sub_area, year FROM yearly_homes WHERE homes IS NOT NULL
), steps AS (
    SELECT *, lead(year) OVER (PARTITION BY dataset, area, sub_area ORDER BY year) AS next_year
    FROM known
)
SELECT dataset, area, sub_area, year + 1 AS first_missing, next_year - 1 AS last_missing,
       next_year::BIGINT - year - 1 AS missing_years
FROM steps
WHERE missing_years > 0
