-- uses: parsed_text, crime_timestamps, geocoded_texts
SELECT DISTINCT
    id_crime, occur_timestamp, as_day AS reported_on, area, crm_cd AS crime_code, status,
    coalesce(part_1_2 = '1', false) AS serious, latitude, longitude, zip_code
FROM crimes
JOIN crime_timestamps ON id_crime = dr_no
LEFT JOIN parsed_text ON text = date_rptd
LEFT JOIN geocoded_texts USING (lat, lon)
