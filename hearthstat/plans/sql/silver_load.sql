-- uses: silver_annual_rent, silver_annual_homes, typed_index
WITH stored AS (
    SELECT 'rent' AS name, year, amount AS measure FROM silver_annual_rent
    UNION ALL SELECT dataset, year, quantity FROM silver_annual_homes
    UNION ALL SELECT 'index', year, value FROM typed_index
)
SELECT table_name, count(name) AS row_count, count(measure) AS filled, sum(measure) AS total,
       min(year) AS first_year, max(year) AS last_year
FROM (VALUES ('rent'), ('started'), ('finished'), ('index')) names(table_name)
LEFT JOIN stored ON name = table_name
GROUP BY table_name
