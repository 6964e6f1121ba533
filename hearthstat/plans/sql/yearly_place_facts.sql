-- uses: yearly_rent, homes_started_vs_finished, yearly_rate, place_name
SELECT f.area, f.sub_area, f.year, name, rent, started, finished, rate
FROM (SELECT area, sub_area, year, rent, started, finished
      FROM yearly_rent FULL JOIN homes_started_vs_finished USING (area, sub_area, year)) f
LEFT JOIN place_name USING (area, sub_area)
LEFT JOIN yearly_rate i ON i.year = f.year
WHERE coalesce(rent, started, finished) IS NOT NULL
