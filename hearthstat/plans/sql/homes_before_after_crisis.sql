-- uses: silver_annual_homes
SELECT area, sub_area,
       count(*) FILTER (year < 2007) AS n_before, avg(quantity) FILTER (year < 2007) AS mean_before,
       count(*) FILTER (year > 2007) AS n_after, avg(quantity) FILTER (year > 2007) AS mean_after
FROM silver_annual_homes
WHERE dataset = 'finished' AND year IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
