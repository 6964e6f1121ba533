-- uses: yearly_finished
WITH parents AS (
    SELECT area, code AS sub_area, parent_area, parent_code
    FROM place_names
    WHERE parent_area IS NOT NULL AND parent_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area, code ORDER BY parent_area, parent_code) = 1
), sums AS (
    SELECT parent_area AS area, parent_code AS sub_area, year, children,
           count(*) AS reporting, sum(finished)::BIGINT AS child_total
    FROM (SELECT *, count(*) OVER (PARTITION BY parent_area, parent_code) AS children FROM parents)
    JOIN yearly_finished USING (area, sub_area)
    GROUP BY parent_area, parent_code, year, children
)
SELECT sums.*, finished AS own_total, finished - child_total AS difference
FROM sums LEFT JOIN yearly_finished USING (area, sub_area, year)
