-- uses: bronze_index_series
SELECT series, year, count(*) AS months, round(avg(rate), 6) AS mean_rate,
       max(rate) FILTER (month = 12) AS december_rate,
       first(month ORDER BY rate DESC, month)::INT AS peak_month
FROM (SELECT series, year, month, max(value) AS rate
      FROM bronze_index_series
      WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND value IS NOT NULL
      GROUP BY ALL)
GROUP BY series, year
