-- uses: silver_listings, silver_crimes, silver_comments, zip_figures
WITH homes AS (
    SELECT zip_code, count(id) AS listings, sum(len(all_comments)) AS comments
    FROM (SELECT DISTINCT zip_code, id FROM silver_listings) LEFT JOIN silver_comments ON id = listing_id
    GROUP BY zip_code
), zips AS (
    SELECT zip_code, row_number() OVER (ORDER BY zip_code) AS zip_key, listings, comments, mtbc_in_days
    FROM homes FULL JOIN zip_figures USING (zip_code)
), facts AS (
    SELECT zip_code, crime_code, occur_timestamp::DATE AS day, count(DISTINCT id_crime) AS crimes,
        dense_rank() OVER (ORDER BY crime_code NULLS LAST) AS offence_rank
    FROM silver_crimes
    GROUP BY zip_code, crime_code, day
)
SELECT
    zip_key::INT AS zip_key, if(crime_code IS NULL, 0, offence_rank)::INT AS offence_key,
    coalesce(strftime(day, '%Y%m%d')::INT, 0) AS day_key, zip_code, coalesce(listings, 0) AS listings,
    coalesce(comments, 0)::BIGINT AS comments, mtbc_in_days, crime_code, day, coalesce(crimes, 0) AS crimes
FROM zips LEFT JOIN facts USING (zip_code)
