-- The last published update of each cell.
-- uses: cell_updates
SELECT *
FROM cell_updates
QUALIFY row_number() OVER (
    PARTITION BY dataset, area, sub_area, year, quarter ORDER BY published_at DESC, update_id DESC
) = 1
