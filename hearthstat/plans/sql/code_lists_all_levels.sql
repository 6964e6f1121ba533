-- uses: downloaded_codes
SELECT area, code,
       last(name ORDER BY fetched_at, download_id) FILTER (name IS NOT NULL) AS name,
       count(DISTINCT name) AS spellings, count(DISTINCT download_id) AS downloads
FROM downloaded_codes
GROUP BY area, code
