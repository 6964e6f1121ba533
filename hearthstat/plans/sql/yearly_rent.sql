-- The greatest positive annual amount of each place and year.
-- uses: typed_figures
SELECT area, sub_area, year, max(amount) AS rent
FROM typed_figures
WHERE dataset = 'rent' AND quarter = '-1' AND year IS NOT NULL AND amount > 0
GROUP BY ALL
