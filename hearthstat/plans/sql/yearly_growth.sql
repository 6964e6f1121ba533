-- Each yearly rent divided by that of the calendar year before.
-- uses: yearly_rent
SELECT r.*, p.rent AS previous, r.rent / p.rent AS growth
FROM yearly_rent r
JOIN yearly_rent p ON p.area = r.area AND p.sub_area = r.sub_area AND p.year = r.year::BIGINT - 1
