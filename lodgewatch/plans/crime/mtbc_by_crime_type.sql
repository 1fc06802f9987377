-- uses: silver_crimes
WITH spaced AS (
    SELECT *, floor((epoch(occur_timestamp) - epoch(lag(occur_timestamp) OVER alike)) / 86400 + 0.5) AS gap
    FROM silver_crimes
    WHERE occur_timestamp IS NOT NULL
    WINDOW alike AS (PARTITION BY zip_code, crime_code ORDER BY occur_timestamp)
)
SELECT
    zip_code, crime_code, count(*) AS crimes, floor(avg(gap) + 0.5) AS mtbc_in_days, max(gap) AS longest_gap_days,
    max(occur_timestamp) AS last_crime_at
FROM spaced
GROUP BY zip_code, crime_code
