-- uses: homes_before_after_crisis, supply_rent_correlation_by_position, inflation_adjusted_rent
WITH places AS (
    SELECT area, sub_area FROM silver_annual_rent
    UNION
    SELECT area, sub_area FROM silver_annual_homes WHERE dataset = 'finished'
)
SELECT area, sub_area, mean_before, mean_after, r,
       count(amount - adjusted_price) AS compared,
       count(*) FILTER (amount - adjusted_price > 0.000001) AS above
FROM places
LEFT JOIN homes_before_after_crisis USING (area, sub_area)
LEFT JOIN supply_rent_correlation_by_position USING (area, sub_area)
LEFT JOIN inflation_adjusted_rent USING (area, sub_area)
GROUP BY ALL
