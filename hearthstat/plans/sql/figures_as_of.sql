-- uses: winning_updates
WITH known AS (
    SELECT *
    FROM cell_updates
    WHERE received_at < TIMESTAMP '2025-03-01 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY dataset, area, sub_area, year, quarter
        ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT dataset, area, sub_area, year, quarter, k.figure AS figure_then,
       CASE WHEN NOT w.withdrawn THEN w.figure END AS figure_now,
       CASE WHEN w.withdrawn THEN 'withdrawn'
            WHEN w.figure IS NOT DISTINCT FROM k.figure THEN 'same'
            ELSE 'revised'
       END AS outcome
FROM known k JOIN winning_updates w USING (dataset, area, sub_area, year, quarter)
WHERE NOT k.withdrawn
