-- The code list entries of every good indicator download.
-- uses: good_indicator_downloads
WITH levels AS (
    SELECT download_id, dataset, fetched_at, age,
           unnest(map_entries(TRY_CAST(body -> '$."Àmbits"' AS MAP(VARCHAR, JSON)))) AS level
    FROM good_indicator_downloads
), entries AS (
    SELECT * EXCLUDE (level), level.key AS area,
           unnest(map_entries(TRY_CAST(level.value AS MAP(VARCHAR, VARCHAR)))) AS entry
    FROM levels
)
SELECT * EXCLUDE (entry), entry.key AS code, entry.value AS name
FROM entries
