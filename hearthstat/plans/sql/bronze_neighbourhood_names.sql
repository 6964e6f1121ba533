-- uses: downloaded_codes
SELECT code, name
FROM downloaded_codes
WHERE age = 1 AND dataset = 'rent' AND area = '107'
