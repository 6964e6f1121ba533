-- uses: yearly_homes
SELECT *, started - finished AS gap,
       avg(finished) FILTER (year < 2007) OVER place AS mean_before,
       avg(finished) FILTER (year > 2007) OVER place AS mean_after
FROM (SELECT area, sub_area, year,
             max(homes) FILTER (dataset = 'started') AS started,
             max(homes) FILTER (dataset = 'finished') AS finished
      FROM yearly_homes
      GROUP BY ALL)
WINDOW place AS (PARTITION BY area, sub_area)
