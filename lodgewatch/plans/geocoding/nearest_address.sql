-- uses: geocoded_texts
SELECT lat AS latitude, lon AS longitude, address_id, address, distance_m
FROM (SELECT lat, lon FROM crimes UNION SELECT latitude, longitude FROM listings)
LEFT JOIN geocoded_texts USING (lat, lon)
