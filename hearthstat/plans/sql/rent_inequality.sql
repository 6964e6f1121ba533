-- A rent counts once for each cheaper neighbourhood, and is taken off once for each dearer one.
-- uses: neighbourhood_rents
SELECT city, year, count(*) AS n, median(rent) AS median_rent, max(rent) / min(rent) AS spread,
       sum(rent * (from_cheapest - from_dearest)) / (count(*) * sum(rent)) AS gini
FROM (SELECT *, rank() OVER (PARTITION BY city, year ORDER BY rent) AS from_cheapest,
             rank() OVER (PARTITION BY city, year ORDER BY rent DESC) AS from_dearest
      FROM neighbourhood_rents)
GROUP BY city, year
HAVING n >= 2
