-- uses: typed_figures
SELECT dataset, area, sub_area, year, quantity
FROM typed_figures
WHERE dataset <> 'rent' AND quarter = '-1'
UNION
SELECT dataset, area, sub_area, year, sum(quantity)::BIGINT
FROM typed_figures
WHERE dataset <> 'rent' AND quarter <> '-1'
GROUP BY ALL
