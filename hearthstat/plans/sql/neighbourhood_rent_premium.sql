-- uses: neighbourhood_rents
SELECT n.sub_area, n.year, city, n.rent, n.rent / c.rent AS premium,
       (rank() OVER (PARTITION BY city, n.year ORDER BY n.rent DESC))::INT AS city_rank
FROM neighbourhood_rents n
LEFT JOIN yearly_rent c ON c.area = '105' AND c.sub_area = city AND c.year = n.year
