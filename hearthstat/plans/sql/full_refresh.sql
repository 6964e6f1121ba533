-- uses: bronze_indicator_records, bronze_index_series
WITH rents AS (
    SELECT area, sub_area,
           CASE WHEN regexp_full_match(year, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
                THEN TRY_CAST(regexp_replace(year, '[^\d.-]*(-?)(\d*)[\d\D]*', '\10\2') AS INT)
           END AS year,
           CASE WHEN regexp_full_match(
                    figure, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                AND isfinite(TRY_CAST(figure AS DOUBLE))
                THEN TRY_CAST(figure AS DOUBLE)
           END AS amount
    FROM bronze_indicator_records
    WHERE dataset = 'rent' AND quarter = '-1' AND area IS NOT NULL AND sub_area IS NOT NULL
)
SELECT r.*,
       lag(amount) OVER (
           PARTITION BY area, sub_area ORDER BY r.year, amount NULLS FIRST, value NULLS FIRST
       ) * (1 + value / 100) AS adjusted_price
FROM rents r
JOIN bronze_index_series i ON i.series = 'general' AND i.year = r.year AND i.month = 12
