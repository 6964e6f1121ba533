-- Every panel row, with its year and figure also read as numbers.
-- uses: raw_figures
SELECT *,
       CASE WHEN regexp_full_match(year, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
            THEN TRY_CAST(regexp_replace(year, '[^\d.-]*(-?)(\d*)[\d\D]*', '\10\2') AS INT)
       END AS year_number,
       CASE WHEN regexp_full_match(figure, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
            THEN TRY_CAST(regexp_replace(figure, '[^\d.-]*(-?)(\d*)[\d\D]*', '\10\2') AS INT)
       END::BIGINT AS quantity,
       CASE WHEN regexp_full_match(
                figure, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(TRY_CAST(figure AS DOUBLE))
            THEN TRY_CAST(figure AS DOUBLE)
       END AS amount
FROM raw_figures
