-- uses: geocoded_texts, geocode_cache_upsert
SELECT DISTINCT
    dr_no AS id_crime,
    CASE WHEN c.address IS NOT NULL THEN 'cache' WHEN g.address IS NOT NULL THEN 'register' ELSE 'none' END AS source,
    coalesce(c.address, g.address) AS address,
    CASE WHEN c.address IS NOT NULL THEN c.zip_code ELSE g.zip_code END AS zip_code
FROM crimes LEFT JOIN geocoded_texts g USING (lat, lon) LEFT JOIN geocode_cache_upsert c USING (latitude, longitude)
