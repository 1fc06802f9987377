-- uses: typed_listings, typed_comments
SELECT
    listing_id,
    max(number_of_reviews) AS stated,
    count(comment_id) FILTER (review_date IS NULL OR review_date <= DATE '2024-03-11') AS found,
    count(comment_id) FILTER (review_date > DATE '2024-03-11') AS later,
    CASE
        WHEN count(l.listing_id) = 0 THEN 'orphan'
        WHEN stated IS NULL THEN 'unstated'
        WHEN found = stated THEN 'match'
        WHEN found < stated THEN 'comments_missing'
        ELSE 'comments_extra' END AS verdict
FROM typed_listings l FULL JOIN typed_comments USING (listing_id)
GROUP BY listing_id
