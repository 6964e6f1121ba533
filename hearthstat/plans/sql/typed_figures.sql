-- The panel rows that have a place, with numbers in place of text.
-- uses: parsed_figures
SELECT dataset, area, sub_area, year_number AS year, quarter, quantity, amount,
       CASE WHEN dataset = 'rent' THEN amount ELSE quantity END AS figure
FROM parsed_figures
WHERE area IS NOT NULL AND sub_area IS NOT NULL
