-- The well-shaped records of every good indicator download.
-- uses: good_indicator_downloads
WITH elements AS (
    SELECT download_id, url, dataset, age,
           unnest(items) AS element, generate_subscripts(items, 1)::INT AS position
    FROM (SELECT *, json_extract(body, '$.valors[*]') AS items FROM good_indicator_downloads)
)
SELECT * EXCLUDE (element),
       coalesce(element ->> '$[0]', element ->> '$.area') AS area,
       coalesce(element ->> '$[1]', element ->> '$.sub_area') AS sub_area,
       coalesce(element ->> '$[2]', element ->> '$.year') AS year,
       coalesce(element ->> '$[3]', element ->> '$.quarter') AS quarter,
       coalesce(element ->> '$[4]',
                if(dataset = 'rent', element ->> '$.amount', element ->> '$.quantity')) AS figure
FROM elements
WHERE json_type(element) = 'OBJECT' OR json_array_length(element) = 5
