-- uses: typed_figures
SELECT DISTINCT dataset, area, sub_area, year, quantity, 'reported' AS origin
FROM typed_figures
WHERE dataset <> 'rent' AND year IS NOT NULL AND quarter = '-1'
UNION ALL
SELECT dataset, area, sub_area, year, sum(quantity)::BIGINT, 'summed'
FROM typed_figures
WHERE dataset <> 'rent' AND year IS NOT NULL AND quarter IS NOT NULL
GROUP BY dataset, area, sub_area, year
HAVING bool_and(quarter <> '-1')
