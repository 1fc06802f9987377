-- The nearest address in range of every place that occurs in a feed or a reply.
-- uses: parsed_places, address_zip_codes
WITH pairs AS (
    SELECT p.latitude, p.longitude, address_id, formatted_address AS address, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(a.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)
    ))) AS distance_m
    FROM (
        SELECT latitude, longitude FROM parsed_places
        UNION SELECT latitude, longitude FROM geocode_replies WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ) p
    JOIN address_points a ON a.latitude BETWEEN p.latitude - 0.003 AND p.latitude + 0.003
    WHERE location_type = 'RANGE_INTERPOLATED'
        AND abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND NOT (a.latitude = 0 AND a.longitude = 0)
)
SELECT DISTINCT ON (latitude, longitude) *
FROM pairs JOIN address_zip_codes USING (address_id)
WHERE round(distance_m, 3) <= 250
ORDER BY latitude, longitude, round(distance_m, 3), address_id
