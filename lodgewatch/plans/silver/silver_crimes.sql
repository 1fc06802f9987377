-- uses: geocoded_texts, parsed_times
WITH spaced AS (
    SELECT
        dr_no AS id_crime, crm_cd AS crime_code, crm_cd_desc AS crime_description, vict_age, vict_sex,
        lat AS latitude, lon AS longitude, address AS crime_address, zip_code, happened_at AS occur_timestamp,
        lag(happened_at) OVER (PARTITION BY zip_code ORDER BY happened_at NULLS FIRST, dr_no) AS previous_date,
        floor((epoch(occur_timestamp) - epoch(previous_date)) / 86400 + 0.5) AS diff_days
    FROM crimes c
    JOIN geocoded_texts USING (lat, lon)
    LEFT JOIN parsed_times t ON t.date_occ = c.date_occ AND t.clock = coalesce(c.time_occ, '0')
    WHERE zip_code IS NOT NULL AND vict_sex != 'None'
)
SELECT *, floor(avg(diff_days) OVER (PARTITION BY zip_code) + 0.5) AS mtbc_in_days FROM spaced
