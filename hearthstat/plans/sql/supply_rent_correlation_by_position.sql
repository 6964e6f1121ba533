-- uses: align_series_by_position
SELECT area, sub_area, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT area, sub_area,
             CASE WHEN amount IS NOT NULL THEN quantity END AS x,
             CASE WHEN quantity IS NOT NULL THEN amount END AS y
      FROM align_series_by_position)
GROUP BY area, sub_area
