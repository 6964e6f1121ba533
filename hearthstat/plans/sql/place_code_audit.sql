-- uses: raw_figures
WITH used AS (
    SELECT area, sub_area AS code, count(*) AS panel_rows
    FROM raw_figures
    WHERE area IS NOT NULL AND sub_area IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT area, code FROM place_names
), unlisted AS (
    SELECT *, trim(code, ' ') AS bare FROM used ANTI JOIN listed USING (area, code)
)
SELECT u.area, u.code, 'unlisted' AS problem, panel_rows, l.code AS suggestion
FROM unlisted u
LEFT JOIN listed l
    ON l.area = u.area AND l.code = if(regexp_full_match(bare, '0+'), '0', ltrim(bare, '0'))
UNION ALL
SELECT area, code, 'unused', 0, NULL FROM listed ANTI JOIN used USING (area, code)
