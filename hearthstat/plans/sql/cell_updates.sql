-- The distinct updates that name a whole cell.
SELECT DISTINCT *
FROM figure_updates
WHERE area IS NOT NULL AND sub_area IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
