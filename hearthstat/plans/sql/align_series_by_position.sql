-- uses: silver_annual_homes, silver_annual_rent
WITH homes AS (
    SELECT area, sub_area, year AS homes_year, quantity,
           row_number() OVER (
               PARTITION BY area, sub_area ORDER BY year, quantity NULLS FIRST) AS position
    FROM silver_annual_homes
    WHERE dataset = 'finished' AND year >= 2005
), rents AS (
    SELECT area, sub_area, year AS rent_year, amount,
           row_number() OVER (
               PARTITION BY area, sub_area ORDER BY year NULLS FIRST, amount NULLS FIRST
           ) AS position
    FROM silver_annual_rent
)
SELECT area, sub_area, position, homes_year, quantity, rent_year, amount,
       homes_year::BIGINT - rent_year AS shift
FROM homes JOIN rents USING (area, sub_area, position)
