-- uses: bronze_indicator_records, bronze_neighbourhood_names, bronze_index_series
SELECT table_name, count(dataset) AS row_count,
       count(DISTINCT (area, sub_area, year, quarter, figure))
           FILTER (dataset IS NOT NULL) AS distinct_rows,
       count(figure) AS filled
FROM (VALUES ('rent'), ('started'), ('finished')) panels(table_name)
LEFT JOIN bronze_indicator_records ON dataset = table_name
GROUP BY table_name
UNION ALL
SELECT 'neighbourhoods', count(*), count(DISTINCT (code, name)), count(name)
FROM bronze_neighbourhood_names
UNION ALL
SELECT 'index', count(*), count(DISTINCT (year, month, value)), count(value)
FROM bronze_index_series
WHERE series = 'general'
