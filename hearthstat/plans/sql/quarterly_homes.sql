-- The greatest non-negative quantity of each calendar quarter.
-- uses: typed_figures
SELECT dataset, area, sub_area, year, TRY_CAST(quarter AS INT) AS quarter, max(quantity) AS quantity
FROM typed_figures
WHERE dataset <> 'rent' AND quarter IN ('1', '2', '3', '4') AND year IS NOT NULL AND quantity >= 0
GROUP BY ALL
