-- The yearly rents of the neighbourhoods whose city is known.
-- uses: yearly_rent
SELECT r.sub_area, r.year, r.rent, min(n.parent_code) AS city
FROM yearly_rent r
JOIN place_names n ON n.area = r.area AND n.code = r.sub_area
WHERE r.area = '107' AND n.parent_area = '105' AND n.parent_code IS NOT NULL
GROUP BY ALL
