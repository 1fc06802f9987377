-- uses: silver_crimes
WITH zips AS (
    SELECT
        zip_code, count(*) AS crimes, count(DISTINCT id_crime) AS reports,
        min(occur_timestamp) AS first_crime_at, max(occur_timestamp) AS last_crime_at,
        max(mtbc_in_days) AS mtbc_in_days,
        avg((epoch(occur_timestamp) - epoch(previous_date)) / 3600) AS mean_gap_hours
    FROM silver_crimes
    GROUP BY zip_code
)
SELECT *, CASE WHEN mtbc_in_days IS NOT NULL THEN rank() OVER (ORDER BY mtbc_in_days DESC NULLS LAST) END AS quiet_rank
FROM zips
