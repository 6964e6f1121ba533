-- uses: parsed_figures
SELECT dataset, area, sub_area, year, quarter, figure,
       CASE WHEN area IS NULL OR sub_area IS NULL THEN 'place'
            WHEN year_number IS NULL THEN 'year'
            WHEN quarter IS NULL OR quarter NOT IN ('-1', '1', '2', '3', '4') THEN 'quarter'
            WHEN figure IS NULL OR regexp_full_match(figure, '[[:space:]]*(\.\.)?[[:space:]]*')
                THEN 'missing'
            WHEN if(dataset = 'rent', amount, quantity) IS NULL THEN 'unreadable'
            WHEN if(dataset = 'rent', amount <= 0, quantity < 0) THEN 'range'
       END AS reason
FROM parsed_figures
WHERE reason IS NOT NULL
