-- uses: typed_listings, typed_comments
SELECT
    l.listing_id, neighbourhood, room_type, count(comment_id) AS reviews,
    reviews * 2 * greatest(minimum_nights, 3)::DOUBLE AS raw_nights, least(raw_nights, 255)::BIGINT AS nights,
    nights / 365 AS occupancy, nights * price AS revenue
FROM typed_listings l
LEFT JOIN typed_comments c
    ON c.listing_id = l.listing_id AND review_date >= DATE '2024-03-11' - 365 AND review_date < DATE '2024-03-11'
GROUP BY l.listing_id, neighbourhood, room_type, minimum_nights, price
