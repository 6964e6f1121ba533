-- uses: cell_updates
WITH changes AS (
    SELECT *
    FROM (SELECT * REPLACE (CASE WHEN NOT withdrawn THEN figure END AS figure) FROM cell_updates)
    WINDOW cell AS (
        PARTITION BY dataset, area, sub_area, year, quarter ORDER BY published_at, update_id)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER cell
         OR figure IS DISTINCT FROM lag(figure) OVER cell
)
SELECT update_id, dataset, area, sub_area, year, quarter,
       (row_number() OVER versions)::INT AS version, figure, withdrawn,
       published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (
    PARTITION BY dataset, area, sub_area, year, quarter ORDER BY published_at, update_id)
