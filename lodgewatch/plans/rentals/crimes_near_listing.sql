-- uses: typed_listings, typed_crimes, place_pairs
SELECT
    listing_id,
    count(id_crime) FILTER (metres <= 250) AS crimes_250m,
    count(id_crime) AS crimes_500m,
    count(id_crime) FILTER (serious) AS serious_500m,
    count(id_crime) FILTER (occur_timestamp >= DATE '2023-03-11' AND occur_timestamp < DATE '2024-03-11')
        AS recent_500m,
    min(distance_m) FILTER (id_crime IS NOT NULL) AS nearest_m
FROM typed_listings
JOIN place_pairs USING (latitude, longitude)
LEFT JOIN typed_crimes c ON c.latitude = to_latitude AND c.longitude = to_longitude
WHERE metres <= 500
GROUP BY listing_id
