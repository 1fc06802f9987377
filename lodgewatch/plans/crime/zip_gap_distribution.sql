-- uses: silver_crimes
SELECT
    zip_code,
    count(*) AS gaps,
    quantile_cont(wait, 0.5) AS median_hours,
    quantile_cont(wait, 0.9) AS p90_hours,
    quantile_cont(wait, 0.99) AS p99_hours,
    max(wait) AS max_hours,
    first(previous_date ORDER BY wait DESC, previous_date) AS longest_from,
    stddev_pop(wait) / nullif(avg(wait), 0) AS variation
FROM (SELECT *, (epoch(occur_timestamp) - epoch(previous_date)) / 3600 AS wait FROM silver_crimes)
WHERE wait IS NOT NULL
GROUP BY zip_code
