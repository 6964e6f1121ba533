-- uses: raw_figures, winning_updates
SELECT * FROM raw_figures ANTI JOIN winning_updates USING (dataset, area, sub_area, year, quarter)
UNION ALL
SELECT dataset, area, sub_area, year, quarter, figure
FROM winning_updates
WHERE NOT withdrawn AND dataset IN ('rent', 'started', 'finished')
