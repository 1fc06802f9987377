-- uses: typed_listings, place_pairs
SELECT
    a.listing_id,
    (row_number() OVER (PARTITION BY a.listing_id ORDER BY metres, b.listing_id))::INT AS rank,
    b.listing_id AS other_id,
    distance_m,
    b.price / a.price AS price_ratio
FROM typed_listings a
JOIN place_pairs USING (latitude, longitude)
JOIN typed_listings b ON b.latitude = to_latitude AND b.longitude = to_longitude AND b.room_type = a.room_type
WHERE a.price > 0 AND b.price > 0 AND a.listing_id != b.listing_id AND coalesce(a.host_id != b.host_id, true)
QUALIFY rank <= 5
