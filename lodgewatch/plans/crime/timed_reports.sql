-- The silver crimes that have a time, each report once.
-- uses: silver_crimes
SELECT DISTINCT id_crime, zip_code, crime_code, occur_timestamp FROM silver_crimes WHERE occur_timestamp IS NOT NULL
