-- uses: yearly_growth, yearly_finished
WITH ranked AS (
    SELECT area, year,
           rank() OVER (PARTITION BY area, year ORDER BY finished)
               + (count(*) OVER (PARTITION BY area, year, finished) - 1) / 2 AS x,
           rank() OVER (PARTITION BY area, year ORDER BY growth)
               + (count(*) OVER (PARTITION BY area, year, growth) - 1) / 2 AS y
    FROM yearly_growth JOIN yearly_finished USING (area, sub_area, year)
    WHERE year >= 2005
)
SELECT area, year, count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rho
FROM ranked
GROUP BY area, year
HAVING n >= 3
