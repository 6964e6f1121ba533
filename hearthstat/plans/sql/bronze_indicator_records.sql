-- uses: downloaded_records
SELECT dataset, area, sub_area, year, quarter, figure
FROM downloaded_records
WHERE age = 1 AND dataset IN ('rent', 'started', 'finished')
