-- The downloads with an array of records. An address's newest has age 1.
SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, download_id DESC) AS age
FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body
      FROM indicator_downloads)
WHERE json_type(body, '$.valors') = 'ARRAY'
