-- uses: parsed_text
SELECT
    listing_id,
    list(coalesce(comments, 'None') ORDER BY date NULLS FIRST, id NULLS FIRST, coalesce(comments, 'None'))
        AS all_comments
FROM listing_comments JOIN parsed_text ON text = listing_id
WHERE as_integer IS NOT NULL
GROUP BY listing_id
