-- uses: yearly_rent, yearly_rate
WITH levels AS (
    SELECT y.year,
           CASE WHEN count(rate) = y.year - 2005 THEN coalesce(product(1 + rate / 100), 1)
           END AS price_level
    FROM (SELECT DISTINCT year FROM yearly_rent WHERE year >= 2005) y
    LEFT JOIN yearly_rate i ON i.year BETWEEN 2006 AND y.year AND rate > -100
    GROUP BY y.year
)
SELECT area, sub_area, year, rent, price_level, rent / price_level AS real_rent,
       100 * real_rent
           / first_value(real_rent) OVER (PARTITION BY area, sub_area ORDER BY year) AS real_index
FROM yearly_rent JOIN levels USING (year)
