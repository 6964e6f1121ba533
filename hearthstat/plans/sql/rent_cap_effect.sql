-- uses: yearly_rent
WITH caps AS (
    SELECT area, sub_area, min(first_year) AS own_cap
    FROM place_events
    WHERE label = 'rent cap'
    GROUP BY ALL
), growths AS (
    SELECT area, own_cap, a.year::BIGINT + 1 AS cap_year, b.year - cap_year AS years_since,
           b.rent / a.rent AS growth
    FROM yearly_rent a
    JOIN yearly_rent b USING (area, sub_area)
    LEFT JOIN caps USING (area, sub_area)
)
SELECT area, cap_year::INT AS cap_year, years_since::INT AS years_since,
       count(*) FILTER (own_cap = cap_year) AS capped,
       count(*) FILTER (own_cap IS NULL) AS controls,
       exp(avg(ln(growth)) FILTER (own_cap = cap_year))
           / exp(avg(ln(growth)) FILTER (own_cap IS NULL)) AS effect
FROM growths
WHERE years_since BETWEEN -4 AND 3 AND years_since <> -1
GROUP BY area, cap_year, years_since
HAVING capped > 0 AND controls > 0
