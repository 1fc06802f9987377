-- uses: silver_crimes
WITH counted AS (
    SELECT zip_code, date_trunc('month', occur_timestamp)::DATE AS month, count(*) AS n
    FROM silver_crimes WHERE occur_timestamp IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT zip_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM counted GROUP BY zip_code
)
SELECT
    zip_code,
    month,
    coalesce(n, 0) AS crimes,
    (sum(coalesce(n, 0)) OVER (PARTITION BY zip_code ORDER BY month ROWS 11 PRECEDING))::BIGINT AS trailing_12,
    lag(coalesce(n, 0), 12) OVER (PARTITION BY zip_code ORDER BY month) AS year_before,
    (coalesce(n, 0) - year_before) / nullif(year_before, 0) AS yearly_change
FROM calendar LEFT JOIN counted USING (zip_code, month)
