-- uses: parsed_text, geocoded_texts
SELECT DISTINCT ON (listing_id) * FROM (
    SELECT
        (SELECT as_integer FROM parsed_text WHERE text = l.id) AS listing_id,
        g.latitude,
        g.longitude,
        (SELECT as_price FROM parsed_text WHERE text = l.price) AS price,
        (SELECT as_integer FROM parsed_text WHERE text = l.host_id) AS host_id,
        (SELECT as_integer FROM parsed_text WHERE text = l.minimum_nights) AS minimum_nights,
        (SELECT as_integer FROM parsed_text WHERE text = l.number_of_reviews) AS number_of_reviews,
        neighbourhood, room_type, license, zip_code
    FROM listings l LEFT JOIN geocoded_texts g ON g.lat = l.latitude AND g.lon = l.longitude
)
WHERE listing_id IS NOT NULL
ORDER BY listing_id, latitude, longitude, price, host_id, minimum_nights, number_of_reviews,
    neighbourhood, room_type, license
