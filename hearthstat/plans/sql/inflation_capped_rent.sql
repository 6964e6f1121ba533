-- uses: yearly_growth, yearly_rate
WITH RECURSIVE continuing AS (
    SELECT g.*, rate FROM yearly_growth g JOIN yearly_rate i ON i.year = g.year
), chains AS (
    SELECT *, rent AS capped_rent, year AS chain_start
    FROM yearly_rent ANTI JOIN continuing USING (area, sub_area, year)
    UNION ALL
    SELECT n.area, n.sub_area, n.year, n.rent,
           least(n.rent, capped_rent * (1 + rate / 100)), chain_start
    FROM chains c
    JOIN continuing n ON n.area = c.area AND n.sub_area = c.sub_area AND n.year - 1 = c.year
)
SELECT * FROM chains
