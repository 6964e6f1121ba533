-- uses: typed_figures
SELECT dataset, area, sub_area, year, quarter, count(*) AS row_count,
       count(DISTINCT figure) AS figures, min(figure) AS low, max(figure) AS high
FROM typed_figures
WHERE year IS NOT NULL AND quarter IS NOT NULL AND figure IS NOT NULL
GROUP BY ALL
HAVING figures > 1
