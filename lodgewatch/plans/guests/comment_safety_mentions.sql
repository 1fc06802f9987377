-- uses: typed_comments, typed_listings, zip_figures
WITH judged AS (
    SELECT
        zip_code,
        [lower(word) FOR word IN regexp_extract_all(comments, '[\pL\pM]+')] AS words,
        words && ['unsafe', 'dangerous', 'sketchy', 'crime', 'theft', 'stolen', 'robbed', 'police'] AS uneasy,
        words && ['safe', 'secure'] AS calm
    FROM typed_comments JOIN typed_listings USING (listing_id)
    WHERE comments IS NOT NULL AND zip_code IS NOT NULL
)
SELECT
    zip_code, count(*) AS comments, count(*) FILTER (uneasy) AS worried,
    count(*) FILTER (calm AND NOT uneasy) AS reassured,
    worried / count(*) AS worried_share, coalesce(max(z.crimes), 0) AS crimes, max(mtbc_in_days) AS mtbc_in_days
FROM judged LEFT JOIN zip_figures z USING (zip_code)
GROUP BY zip_code
