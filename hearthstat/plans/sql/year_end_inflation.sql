-- uses: typed_index
SELECT year, value,
       CASE WHEN year BETWEEN 2007 AND 2008 THEN 'crisis'
            WHEN year BETWEEN 2020 AND 2022 THEN 'pandemic'
       END AS label
FROM typed_index
WHERE month = 12 AND year >= 2005
