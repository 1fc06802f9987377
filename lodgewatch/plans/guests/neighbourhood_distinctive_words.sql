-- uses: typed_comments, typed_listings
WITH counted AS (
    SELECT neighbourhood, lower(written) AS word, count(*) AS uses
    FROM (
        SELECT neighbourhood, unnest(regexp_extract_all(comments, '[\pL\pM]+')) AS written
        FROM typed_comments JOIN typed_listings USING (listing_id)
    )
    WHERE neighbourhood IS NOT NULL AND length(written) >= 3
    GROUP BY 1, 2
), scored AS (
    SELECT *, uses * ln(count(DISTINCT neighbourhood) OVER () / count(*) OVER (PARTITION BY word)) AS score FROM counted
)
SELECT
    neighbourhood, (row_number() OVER (PARTITION BY neighbourhood ORDER BY round(score, 9) DESC, word))::INT AS rank,
    word, uses, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
