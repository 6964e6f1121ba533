-- Without a true correlation, asin(r) has a density proportional to cos^(n - 3). The p-value is
-- its tail, integrated here by the midpoint rule.
-- uses: yearly_rent, yearly_finished
WITH places AS (
    SELECT area, sub_area, count(*) AS n,
           CASE WHEN min(rent) < max(rent) AND min(finished) < max(finished)
                THEN corr(rent, finished) END AS r
    FROM yearly_rent JOIN yearly_finished USING (area, sub_area, year)
    WHERE year >= 2005
    GROUP BY area, sub_area
)
SELECT area, sub_area, n, r,
       CASE WHEN n > 2 AND r IS NOT NULL THEN
           angle * list_avg([cos(angle * (k + 0.5) / 2000) ** (n - 3) FOR k IN range(2000)])
           > 0.95 * sqrt(pi()) / 2 * exp(lgamma((n - 2) / 2) - lgamma((n - 1) / 2))
       END AS significant
FROM (SELECT *, asin(least(abs(r), 1)) AS angle FROM places)
