-- uses: quarterly_homes
WITH complete AS (
    SELECT * FROM quarterly_homes
    QUALIFY count(*) OVER (PARTITION BY dataset, area, sub_area, year) = 4
)
SELECT dataset, area, sub_area, max(years) AS complete_years,
       max(homes) FILTER (quarter = 1) / nullif(sum(homes), 0) AS q1,
       max(homes) FILTER (quarter = 2) / nullif(sum(homes), 0) AS q2,
       max(homes) FILTER (quarter = 3) / nullif(sum(homes), 0) AS q3,
       max(homes) FILTER (quarter = 4) / nullif(sum(homes), 0) AS q4,
       first(quarter ORDER BY homes DESC, quarter) AS peak_quarter
FROM (SELECT dataset, area, sub_area, quarter, count(*) AS years, sum(quantity) AS homes
      FROM complete
      GROUP BY ALL)
GROUP BY dataset, area, sub_area
