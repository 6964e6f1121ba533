-- uses: yearly_finished
SELECT county, year, sum(finished)::BIGINT AS finished, count(DISTINCT sub_area) AS cities
FROM (SELECT h.*, coalesce(min(parent_code), 'unknown') AS county
      FROM yearly_finished h
      LEFT JOIN place_names n ON n.area = h.area AND code = sub_area AND parent_area = '103'
      WHERE h.area = '105'
      GROUP BY ALL)
GROUP BY CUBE (county, year)
