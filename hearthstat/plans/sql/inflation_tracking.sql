-- uses: yearly_growth, yearly_rate
WITH compared AS (
    SELECT area, sub_area, g.year, rent / (previous * (1 + rate / 100)) AS ratio,
           ratio > 1.000000001 AS above
    FROM yearly_growth g JOIN yearly_rate i ON i.year = g.year
    WHERE rate > -100
), runs AS (
    SELECT area, sub_area, count(*) AS length, min(year) AS start
    FROM (SELECT *, year - row_number() OVER (PARTITION BY area, sub_area ORDER BY year) AS run
          FROM compared WHERE above)
    GROUP BY area, sub_area, run
    QUALIFY row_number() OVER (PARTITION BY area, sub_area ORDER BY length DESC, start) = 1
)
SELECT area, sub_area, count(*) AS years_compared, count(*) FILTER (above) AS years_above,
       avg(ratio) AS mean_ratio, coalesce(max(length), 0) AS longest_run, max(start) AS run_start
FROM compared LEFT JOIN runs USING (area, sub_area)
GROUP BY area, sub_area
