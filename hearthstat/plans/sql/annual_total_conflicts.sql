-- uses: typed_figures
SELECT dataset, area, sub_area, year,
       max(quantity) FILTER (quarter = '-1') AS reported,
       (sum(quantity) FILTER (quarter <> '-1'))::BIGINT AS summed,
       reported - summed AS difference,
       count(*) FILTER (quarter <> '-1') AS quarter_rows,
       count(DISTINCT quarter) FILTER (quarter <> '-1') AS quarters
FROM typed_figures
WHERE dataset <> 'rent' AND year IS NOT NULL AND quantity IS NOT NULL
GROUP BY dataset, area, sub_area, year
HAVING reported <> summed
