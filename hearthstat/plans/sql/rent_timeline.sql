-- uses: silver_annual_rent
SELECT *,
       CASE WHEN year IN (2007, 2008) THEN 'crisis'
            WHEN year = 2020 THEN 'intervention|pandemic'
            WHEN year IN (2021, 2022) THEN 'pandemic'
       END AS labels
FROM silver_annual_rent
WHERE year IS NOT NULL
