-- uses: yearly_rent, yearly_rate
SELECT area, sub_area, r.year, rent AS amount,
       lag(rent) OVER (PARTITION BY area, sub_area ORDER BY r.year) * (1 + rate / 100)
           AS adjusted_price,
       CASE WHEN r.year = 2020 THEN 'intervention' END AS labels
FROM yearly_rent r JOIN yearly_rate i ON i.year = r.year
