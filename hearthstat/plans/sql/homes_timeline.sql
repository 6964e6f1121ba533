-- uses: silver_annual_homes
SELECT *,
       CASE WHEN year BETWEEN 2007 AND 2008 THEN 'crisis'
            WHEN year BETWEEN 2020 AND 2022 THEN 'pandemic'
       END AS label
FROM silver_annual_homes
WHERE year IS NOT NULL
