-- uses: yearly_finished
WITH sides AS (
    SELECT area, sub_area, year AS break_year,
           count(*) OVER earlier AS m, avg(finished) OVER earlier AS mean_before,
           count(*) OVER later AS n, avg(finished) OVER later AS mean_after
    FROM yearly_finished
    WINDOW earlier AS (PARTITION BY area, sub_area ORDER BY year
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY area, sub_area ORDER BY year
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT *, m * n / (m + n) * (mean_before - mean_after) ** 2 AS score
    FROM sides
    WHERE m >= 3 AND n >= 3
    QUALIFY score >= 0.999999999 * max(score) OVER (PARTITION BY area, sub_area)
)
SELECT DISTINCT ON (area, sub_area) area, sub_area, break_year, mean_before, mean_after
FROM best
ORDER BY break_year
