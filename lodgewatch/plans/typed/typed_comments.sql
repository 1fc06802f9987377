-- uses: parsed_text
SELECT DISTINCT ON (comment_id) * FROM (
    SELECT
        (SELECT as_integer FROM parsed_text WHERE text = c.id) AS comment_id,
        (SELECT as_integer FROM parsed_text WHERE text = c.listing_id) AS listing_id,
        (SELECT as_day FROM parsed_text WHERE text = c.date) AS review_date,
        (SELECT as_integer FROM parsed_text WHERE text = c.reviewer_id) AS reviewer_id,
        comments
    FROM listing_comments c
)
WHERE comment_id IS NOT NULL AND listing_id IS NOT NULL
ORDER BY comment_id, review_date DESC NULLS LAST, comments DESC NULLS LAST, listing_id DESC, reviewer_id DESC NULLS LAST
