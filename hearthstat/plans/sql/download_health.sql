WITH logs AS (
    SELECT url, fetched_at, download_id, body, '$.valors' AS records FROM indicator_downloads
    UNION ALL
    SELECT url, fetched_at, download_id, body, '$.Data' FROM index_downloads
), judged AS (
    SELECT *, json_type(document, records) IS NOT DISTINCT FROM 'ARRAY' AS is_good,
           json_type(document) IS DISTINCT FROM 'OBJECT' AS is_corrupt
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM logs)
)
SELECT url, count(*) AS attempts, count(*) FILTER (is_good) AS good,
       count(*) FILTER (is_corrupt) AS corrupt, max(fetched_at) AS last_attempt_at,
       max(fetched_at) FILTER (is_good) AS last_good_at,
       NOT last(is_good ORDER BY fetched_at, download_id) AS stale
FROM judged
GROUP BY url
