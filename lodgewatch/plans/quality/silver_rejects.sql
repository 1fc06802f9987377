-- uses: parsed_text, geocoded_texts
SELECT * FROM (
    SELECT 'listings' AS dataset, id AS record_key, CASE
        WHEN (SELECT as_number FROM parsed_text WHERE text = l.latitude) IS NULL THEN 'bad_latitude'
        WHEN (SELECT as_number FROM parsed_text WHERE text = l.longitude) IS NULL THEN 'bad_longitude'
        WHEN address IS NULL THEN 'no_address'
        WHEN zip_code IS NULL THEN 'no_zip' END AS reason
    FROM listings l LEFT JOIN geocoded_texts g ON g.lat = l.latitude AND g.lon = l.longitude
    UNION ALL
    SELECT 'crimes', dr_no, CASE
        WHEN address IS NULL THEN 'no_address'
        WHEN zip_code IS NULL THEN 'no_zip'
        WHEN coalesce(vict_sex, 'None') = 'None' THEN 'no_victim_sex' END
    FROM crimes LEFT JOIN geocoded_texts USING (lat, lon)
    UNION ALL
    SELECT 'comments', listing_id, CASE WHEN as_integer IS NULL THEN 'bad_listing_id' END
    FROM listing_comments LEFT JOIN parsed_text ON text = listing_id
)
WHERE reason IS NOT NULL
