-- uses: typed_figures
WITH figures AS (
    SELECT area, sub_area, year, quarter, amount
    FROM typed_figures
    WHERE dataset = 'rent' AND year IS NOT NULL AND amount > 0
), medians AS (
    SELECT area, sub_area, year, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS typical
    FROM figures
    GROUP BY area, sub_area, year
    HAVING count(*) >= 3
)
SELECT *
FROM figures JOIN medians USING (area, sub_area, year)
WHERE amount > 4 * typical OR amount < typical / 4
