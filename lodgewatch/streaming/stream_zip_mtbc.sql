-- uses: silver_crimes
SELECT
    zip_code, count(*) AS crimes, max(occur_timestamp) AS last_crime_at, sum(diff_days)::BIGINT AS gap_days,
    max(mtbc_in_days) AS mtbc_in_days
FROM silver_crimes
GROUP BY zip_code
