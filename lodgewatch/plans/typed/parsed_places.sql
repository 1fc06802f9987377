-- The pairs of coordinate texts that form a place.
-- uses: parsed_text
SELECT lat, lon, y.as_number AS latitude, x.as_number AS longitude
FROM (
    SELECT lat, lon FROM crimes
    UNION SELECT lat, lon FROM crime_updates
    UNION SELECT latitude, longitude FROM listings
)
JOIN parsed_text y ON y.text = lat
JOIN parsed_text x ON x.text = lon
WHERE abs(y.as_number) <= 90 AND abs(x.as_number) <= 180 AND NOT (y.as_number = 0 AND x.as_number = 0)
