-- uses: yearly_rent
WITH places AS (
    SELECT area, b.rent / a.rent AS growth,
           count(*) OVER (PARTITION BY area) AS n,
           rank() OVER (PARTITION BY area ORDER BY a.rent) - 1 AS cheaper_2005,
           rank() OVER (PARTITION BY area ORDER BY b.rent) - 1 AS cheaper_2023
    FROM yearly_rent a JOIN yearly_rent b USING (area, sub_area)
    WHERE a.year = 2005 AND b.year = 2023
)
SELECT area, (1 + 5 * cheaper_2005 // n)::INT AS fifth_2005,
       (1 + 5 * cheaper_2023 // n)::INT AS fifth_2023, count(*) AS places,
       count(*) / sum(count(*)) OVER (PARTITION BY area, fifth_2005) AS share,
       avg(growth) AS mean_growth
FROM places
GROUP BY area, fifth_2005, fifth_2023
