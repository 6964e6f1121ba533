-- uses: downloaded_rates
SELECT series, year, month,
       first(value ORDER BY fetched_at, download_id, value DESC) AS first_rate,
       last(value ORDER BY fetched_at, download_id, value) AS last_rate,
       last_rate - first_rate AS revision
FROM downloaded_rates
WHERE year IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL
GROUP BY series, year, month
HAVING first_rate <> last_rate
