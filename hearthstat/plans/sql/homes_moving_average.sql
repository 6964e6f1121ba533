-- uses: yearly_finished
SELECT h.*,
       avg(e.finished) FILTER (e.year >= h.year::BIGINT - 4) AS moving_mean,
       count(*) FILTER (e.year >= h.year::BIGINT - 4) AS years_used,
       max(e.finished) AS peak,
       first(e.year ORDER BY e.finished DESC, e.year) AS peak_year
FROM yearly_finished h
JOIN yearly_finished e ON e.area = h.area AND e.sub_area = h.sub_area AND e.year <= h.year
GROUP BY h.area, h.sub_area, h.year, h.finished
