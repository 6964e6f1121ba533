-- The entries of every good index download. An address's newest download has age 1.
WITH good AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, download_id DESC) AS age
    FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body
          FROM index_downloads)
    WHERE json_type(body, '$.Data') = 'ARRAY'
)
SELECT series, fetched_at, download_id, age,
       CASE WHEN json_type(entry, '$.Anyo') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.Anyo' AS BIGINT) END AS year,
       CASE WHEN json_type(entry, '$.FK_Periodo') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.FK_Periodo' AS BIGINT) END AS month,
       CASE WHEN json_type(entry, '$.Valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(entry ->> '$.Valor' AS DOUBLE) END AS value
FROM (SELECT * EXCLUDE (body), unnest(json_extract(body, '$.Data[*]')) AS entry FROM good)
WHERE json_type(entry) = 'OBJECT'
