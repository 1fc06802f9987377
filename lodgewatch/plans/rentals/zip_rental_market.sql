-- uses: typed_listings, zip_figures
SELECT
    zip_code,
    count(listing_id) AS listings,
    count(DISTINCT host_id) AS hosts,
    count(*) FILTER (room_type = 'Entire home/apt') AS entire_homes,
    median(price) AS median_price,
    coalesce(max(z.crimes), 0) AS crimes,
    max(mtbc_in_days) AS mtbc_in_days,
    coalesce(max(z.crimes), 0) / nullif(count(listing_id), 0) AS crimes_per_listing
FROM typed_listings FULL JOIN zip_figures z USING (zip_code)
WHERE zip_code IS NOT NULL
GROUP BY zip_code
