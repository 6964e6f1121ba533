-- uses: yearly_growth, yearly_finished
SELECT area, sub_area, g.year - h.year AS lag_years, count(*) AS n,
       CASE WHEN min(growth) < max(growth) AND min(finished) < max(finished)
            THEN corr(growth, finished) END AS r
FROM yearly_growth g JOIN yearly_finished h USING (area, sub_area)
WHERE g.year >= 2005 AND g.year::BIGINT - h.year BETWEEN 0 AND 5
GROUP BY area, sub_area, lag_years
HAVING n >= 3
