-- The consumer index after the last published update of each month.
WITH winners AS (
    SELECT *
    FROM index_updates
    WHERE series = 'general' AND year IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT year, month, value FROM consumer_index ANTI JOIN winners USING (year, month)
UNION ALL
SELECT year, month, value FROM winners WHERE NOT withdrawn
