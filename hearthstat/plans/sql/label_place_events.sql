-- uses: yearly_rent
SELECT r.*, count(DISTINCT label) AS events,
       string_agg(DISTINCT label, '|' ORDER BY label) AS labels
FROM yearly_rent r
LEFT JOIN place_events e
    ON e.area = r.area AND e.sub_area = r.sub_area
    AND year >= first_year AND year <= coalesce(last_year, 2147483647)
GROUP BY ALL
