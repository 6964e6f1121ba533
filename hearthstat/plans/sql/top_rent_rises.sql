-- uses: yearly_growth, place_name
SELECT area, year,
       (row_number() OVER (PARTITION BY area, year ORDER BY growth DESC, sub_area))::INT
           AS position,
       sub_area, name, rent, growth
FROM yearly_growth LEFT JOIN place_name USING (area, sub_area)
QUALIFY position <= 10
