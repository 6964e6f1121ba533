-- uses: raw_figures
SELECT dataset, nullif(area, '') AS area, count(*) AS row_count, count(DISTINCT sub_area) AS codes,
       count(*) FILTER (quarter = '-1') AS annual_rows, count(figure) AS filled
FROM raw_figures
GROUP BY ALL
