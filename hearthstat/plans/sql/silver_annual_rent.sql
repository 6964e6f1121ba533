-- uses: typed_figures
SELECT area, sub_area, year, amount
FROM typed_figures
WHERE dataset = 'rent' AND quarter = '-1'
