-- The consumer index with 32-bit years and months.
SELECT TRY_CAST(year AS INT) AS year, TRY_CAST(month AS INT) AS month, value
FROM consumer_index
