-- The three panels as one table of text.
SELECT 'rent' AS dataset, area, sub_area, year, quarter, amount AS figure FROM rent_prices
UNION ALL
SELECT 'started', area, sub_area, year, quarter, quantity FROM homes_started
UNION ALL
SELECT 'finished', area, sub_area, year, quarter, quantity FROM homes_finished
