-- uses: geocoded_texts
SELECT
    id, coalesce(name, 'None') AS description, g.latitude, g.longitude, coalesce(room_type, 'None') AS room_type, price,
    address AS listing_address, zip_code
FROM listings l JOIN geocoded_texts g ON g.lat = l.latitude AND g.lon = l.longitude
WHERE zip_code IS NOT NULL
