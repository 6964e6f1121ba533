-- uses: quarterly_homes
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, area, sub_area, year) AS quarters
    FROM quarterly_homes
), reported AS (
    SELECT * FROM typed_figures WHERE quarter = '-1' AND quantity >= 0
), unfinished AS (
    SELECT dataset, area, sub_area, year, quarters, list(quarter) AS known,
           sum(quantity)::BIGINT AS published
    FROM counted ANTI JOIN reported USING (dataset, area, sub_area, year)
    WHERE quarters < 4
    GROUP BY ALL
)
SELECT u.dataset, u.area, u.sub_area, u.year, u.quarters::INT AS quarters, published,
       (coalesce(sum(e.quantity) FILTER (list_contains(known, e.quarter)), 0) + 5 * u.quarters)
           / (coalesce(sum(e.quantity), 0) + 20) AS usual_share,
       published / usual_share AS estimate
FROM unfinished u LEFT JOIN counted e
  ON (e.dataset, e.area, e.sub_area) = (u.dataset, u.area, u.sub_area)
 AND e.year < u.year AND e.quarters = 4
GROUP BY u.dataset, u.area, u.sub_area, u.year, u.quarters, published
