-- uses: typed_comments
SELECT
    listing_id, list(coalesce(comments, 'None') ORDER BY review_date NULLS FIRST, comment_id) AS all_comments,
    count(*) AS reviews, max(review_date) AS last_review
FROM typed_comments
GROUP BY listing_id
