-- The greatest reported total of each year or, without an annual row, the sum of its other rows.
-- uses: typed_figures
SELECT dataset, area, sub_area, year,
       CASE WHEN bool_or(quarter = '-1') THEN max(quantity) FILTER (quarter = '-1')
            ELSE sum(quantity)::BIGINT
       END AS homes
FROM typed_figures
WHERE dataset <> 'rent' AND quarter IS NOT NULL AND year IS NOT NULL
GROUP BY dataset, area, sub_area, year
