-- uses: first_and_last_figures
WITH changes AS (
    SELECT dataset, first_figure AS old, last_figure AS new,
           CASE WHEN regexp_full_match(year, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
                THEN TRY_CAST(regexp_replace(year, '[^\d.-]*(-?)(\d*)[\d\D]*', '\10\2') AS INT)
           END AS year
    FROM first_and_last_figures
)
SELECT dataset, year, count(*) AS cells,
       count(*) FILTER (new > old) AS raised,
       count(*) FILTER (new < old) AS lowered,
       count(*) FILTER (abs(new - old) - abs(old) / 10 > 0.000001) AS large,
       avg(CASE WHEN new = old THEN 0 ELSE (new - old) / greatest(abs(old), abs(new)) END) AS bias
FROM changes
GROUP BY ALL
