-- uses: homes_before_after_crisis, supply_rent_correlation_by_position, inflation_adjusted_rent
-- uses: year_end_inflation
WITH city AS (SELECT '105' AS area, '8019' AS sub_area)
SELECT dataset AS measure, year, quantity::DOUBLE AS value
FROM city NATURAL JOIN silver_annual_homes
UNION ALL
SELECT 'rent', year, amount FROM city NATURAL JOIN silver_annual_rent
UNION ALL
SELECT 'inflation', year, value FROM year_end_inflation
UNION ALL
SELECT 'adjusted_price', year, adjusted_price FROM city NATURAL JOIN inflation_adjusted_rent
UNION ALL
SELECT 'mean_before', NULL, mean_before FROM city NATURAL LEFT JOIN homes_before_after_crisis
UNION ALL
SELECT 'mean_after', NULL, mean_after FROM city NATURAL LEFT JOIN homes_before_after_crisis
UNION ALL
SELECT 'correlation', NULL, r FROM city NATURAL LEFT JOIN supply_rent_correlation_by_position
