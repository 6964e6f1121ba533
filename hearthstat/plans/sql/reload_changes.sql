-- uses: downloaded_records
SELECT url, area, sub_area, year, quarter, figure,
       count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count
FROM downloaded_records
WHERE url IN (SELECT url FROM good_indicator_downloads WHERE age = 2)
GROUP BY ALL
HAVING old_count <> new_count
