-- uses: silver_listings, silver_comments, zip_figures
SELECT l.*, all_comments, coalesce(z.crimes, 0) AS crime_count, last_crime_at, mtbc_in_days
FROM silver_listings l LEFT JOIN silver_comments ON listing_id = id LEFT JOIN zip_figures z USING (zip_code)
