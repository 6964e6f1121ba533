-- uses: yearly_rent
WITH lows AS (
    SELECT r.*, max(e.rent) AS peak_rent,
           first(e.year ORDER BY e.rent DESC, e.year DESC) AS peak_year
    FROM yearly_rent r JOIN yearly_rent e USING (area, sub_area)
    WHERE e.year < r.year AND e.rent > r.rent
    GROUP BY ALL
), slumps AS (
    SELECT area, sub_area, peak_year, peak_rent,
           first(year ORDER BY rent, year) AS trough_year, min(rent) AS trough_rent
    FROM lows
    GROUP BY ALL
)
SELECT *, 1 - trough_rent / peak_rent AS depth,
       (SELECT min(year) FROM yearly_rent r
        WHERE r.area = s.area AND r.sub_area = s.sub_area AND year > peak_year AND rent >= peak_rent
       ) AS recovery_year
FROM slumps s
