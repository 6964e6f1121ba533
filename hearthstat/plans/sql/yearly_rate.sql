-- The greatest finite December value of each year.
SELECT year, max(value) AS rate
FROM consumer_index
WHERE month = 12 AND isfinite(value)
GROUP BY year
