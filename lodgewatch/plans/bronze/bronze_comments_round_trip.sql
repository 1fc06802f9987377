SELECT
    nullif(listing_id, '') AS listing_id, nullif(id, '') AS id, nullif(date, '') AS date,
    nullif(reviewer_id, '') AS reviewer_id, nullif(reviewer_name, '') AS reviewer_name, nullif(comments, '') AS comments
FROM listing_comments
