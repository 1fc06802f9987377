-- uses: typed_comments, typed_listings, timed_reports
SELECT
    comment_id,
    listing_id,
    l.zip_code,
    max({'at': occur_timestamp, 'id': id_crime}).id AS last_crime_id,
    max(occur_timestamp) AS last_crime_at,
    count(*) FILTER (occur_timestamp >= review_date - 7) AS crimes_7d
FROM typed_comments
JOIN typed_listings l USING (listing_id)
LEFT JOIN timed_reports c ON c.zip_code = l.zip_code AND occur_timestamp < review_date
WHERE review_date IS NOT NULL AND l.zip_code IS NOT NULL
GROUP BY 1, 2, 3
