-- uses: geocoded_texts, place_pairs
WITH RECURSIVE places AS MATERIALIZED (
    SELECT DISTINCT latitude, longitude, zip_code
    FROM geocoded_texts
    SEMI JOIN (SELECT lat, lon FROM crimes UNION SELECT latitude, longitude FROM listings) USING (lat, lon)
), reached(latitude, longitude, zip_code, hops) USING KEY (latitude, longitude) AS (
    SELECT latitude, longitude, zip_code, 0 FROM places WHERE zip_code IS NOT NULL
    UNION ALL
    SELECT to_latitude, to_longitude, min(front.zip_code), min(front.hops) + 1
    FROM reached front
    JOIN place_pairs USING (latitude, longitude)
    SEMI JOIN places ON places.latitude = to_latitude AND places.longitude = to_longitude
    ANTI JOIN recurring.reached known ON known.latitude = to_latitude AND known.longitude = to_longitude
    WHERE metres <= 200
    GROUP BY to_latitude, to_longitude
)
SELECT latitude, longitude, reached.zip_code, hops
FROM places LEFT JOIN reached USING (latitude, longitude)
WHERE places.zip_code IS NULL
