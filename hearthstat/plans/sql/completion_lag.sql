-- uses: quarterly_homes
WITH lags AS (
    SELECT s.area, s.sub_area,
           4 * (f.year::BIGINT - s.year) + f.quarter - s.quarter AS lag_quarters,
           count(*) AS n, corr(s.quantity, f.quantity) AS r
    FROM quarterly_homes s JOIN quarterly_homes f USING (area, sub_area)
    WHERE s.dataset = 'started' AND f.dataset = 'finished' AND lag_quarters BETWEEN 1 AND 16
    GROUP BY ALL
    HAVING n >= 12 AND min(s.quantity) < max(s.quantity) AND min(f.quantity) < max(f.quantity)
)
SELECT DISTINCT ON (area, sub_area) area, sub_area, lag_quarters::INT AS lag_quarters, n, r
FROM (SELECT * FROM lags QUALIFY r >= max(r) OVER (PARTITION BY area, sub_area) - 1e-9)
ORDER BY lag_quarters
