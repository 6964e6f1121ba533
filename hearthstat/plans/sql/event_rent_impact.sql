-- uses: yearly_rent
WITH rents AS (SELECT *, avg(rent) OVER (PARTITION BY area, year) AS level FROM yearly_rent)
SELECT e.*, b.rent / a.rent AS growth, b.level / a.level AS level_growth,
       growth / level_growth AS relative_growth
FROM (SELECT DISTINCT area, sub_area, label, first_year, last_year FROM place_events) e
JOIN rents a ON a.area = e.area AND a.sub_area = e.sub_area AND a.year = first_year::BIGINT - 1
JOIN rents b ON b.area = e.area AND b.sub_area = e.sub_area AND b.year = last_year
WHERE label IS NOT NULL AND first_year <= last_year
