-- uses: typed_listings, crimes_near_listing
WITH offers AS (
    SELECT listing_id, neighbourhood, room_type, price, crimes_500m
    FROM typed_listings JOIN crimes_near_listing USING (listing_id)
    WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price IS NOT NULL
)
SELECT * FROM offers a WHERE NOT EXISTS (
    FROM offers b
    WHERE b.neighbourhood = a.neighbourhood AND b.room_type = a.room_type
        AND b.price <= a.price AND b.crimes_500m <= a.crimes_500m
        AND (b.price < a.price OR b.crimes_500m < a.crimes_500m)
)
