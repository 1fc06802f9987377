-- uses: silver_listings, silver_crimes, silver_comments
SELECT
    'listings' AS dataset, 1 AS published_by, (SELECT count(*) FROM listings) AS bronze_rows, count(*) AS silver_rows
FROM silver_listings
UNION ALL SELECT 'crimes', 2, (SELECT count(*) FROM crimes), count(*) FROM silver_crimes
UNION ALL SELECT 'comments', 2, (SELECT count(*) FROM listing_comments), count(*) FROM silver_comments
