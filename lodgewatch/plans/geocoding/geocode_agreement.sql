-- uses: geocode_cache_upsert, register_answers
SELECT
    c.zip_code,
    count(*) AS places,
    count(*) FILTER (r.zip_code = c.zip_code) AS same_zip,
    count(*) FILTER (r.zip_code != c.zip_code) AS other_zip,
    count(*) FILTER (r.zip_code IS NULL) AS no_zip,
    same_zip / nullif(same_zip + other_zip, 0) AS agreement
FROM geocode_cache_upsert c LEFT JOIN register_answers r USING (latitude, longitude)
WHERE c.zip_code IS NOT NULL
GROUP BY c.zip_code
