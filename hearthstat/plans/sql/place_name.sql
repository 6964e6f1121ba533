-- The least trimmed name of each listed place.
SELECT area, code AS sub_area, min(trim(name, ' ')) AS name
FROM place_names
GROUP BY ALL
