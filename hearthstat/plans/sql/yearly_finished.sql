-- The years in which a place's number of finished homes is known.
-- uses: yearly_homes
SELECT area, sub_area, year, homes AS finished
FROM yearly_homes
WHERE dataset = 'finished' AND homes IS NOT NULL
