-- uses: quarterly_homes
WITH totals AS (
    SELECT dataset, area, sub_area, year, max(quantity) AS total
    FROM typed_figures
    WHERE dataset = 'finished' AND quarter = '-1' AND quantity >= 0
    GROUP BY ALL
), shares AS (
    SELECT *, total * quantity // summed AS whole, total * quantity % summed AS remainder
    FROM (SELECT *, sum(quantity) OVER same_year AS summed
          FROM quarterly_homes JOIN totals USING (dataset, area, sub_area, year)
          WINDOW same_year AS (PARTITION BY area, sub_area, year)
          QUALIFY count(*) OVER same_year = 4 AND summed > 0)
)
SELECT area, sub_area, year, quarter, quantity,
       (whole + (
           row_number() OVER (PARTITION BY area, sub_area, year ORDER BY remainder DESC, quarter)
           <= total - sum(whole) OVER (PARTITION BY area, sub_area, year)
       )::INT)::BIGINT AS scaled
FROM shares
