-- Each cell's first and last readable figure, and when the last one was published.
-- uses: cell_updates
WITH releases AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    figure, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                AND isfinite(TRY_CAST(figure AS DOUBLE))
                THEN TRY_CAST(figure AS DOUBLE)
           END AS number
    FROM cell_updates
    WHERE NOT withdrawn
)
SELECT dataset, area, sub_area, year, quarter,
       first(number ORDER BY published_at, update_id) AS first_figure,
       last(number ORDER BY published_at, update_id) AS last_figure,
       max(published_at) AS revised_at
FROM releases
WHERE number IS NOT NULL
GROUP BY ALL
