-- uses: parsed_places, geocode_cache_upsert
WITH demand AS (
    SELECT latitude, longitude, count(*) FILTER (is_crime) AS crime_rows, count(*) FILTER (NOT is_crime) AS listing_rows
    FROM (SELECT lat, lon, true AS is_crime FROM crimes UNION ALL SELECT latitude, longitude, false FROM listings)
    JOIN parsed_places USING (lat, lon)
    GROUP BY ALL
)
SELECT *, row_number() OVER busiest AS priority, (sum(crime_rows + listing_rows) OVER busiest)::BIGINT AS rows_covered
FROM demand ANTI JOIN geocode_cache_upsert USING (latitude, longitude)
WINDOW busiest AS (ORDER BY crime_rows + listing_rows DESC, latitude, longitude)
