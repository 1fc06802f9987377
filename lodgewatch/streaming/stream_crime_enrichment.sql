-- uses: silver_crimes
SELECT DISTINCT * EXCLUDE (previous_date, diff_days, mtbc_in_days) FROM silver_crimes
