-- uses: typed_figures
WITH known AS (
    SELECT area, sub_area, year,
           coalesce(max(amount) FILTER (quarter = '-1'), avg(amount)) AS rent,
           if(bool_or(quarter = '-1'), 'reported', 'quarters') AS origin
    FROM typed_figures
    WHERE dataset = 'rent' AND year IS NOT NULL AND amount > 0
      AND quarter IN ('-1', '1', '2', '3', '4')
    GROUP BY area, sub_area, year
), gaps AS (
    SELECT *, lead(year::BIGINT) OVER place - year AS span, lead(rent) OVER place AS next_rent
    FROM known
    WINDOW place AS (PARTITION BY area, sub_area ORDER BY year)
    QUALIFY span BETWEEN 2 AND 6
)
SELECT * FROM known
UNION ALL
SELECT area, sub_area, (year + step)::INT, rent + (next_rent - rent) * step / span, 'interpolated'
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
