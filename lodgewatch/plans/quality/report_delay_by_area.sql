-- uses: typed_crimes
SELECT
    area,
    year(occur_timestamp)::INT AS year,
    count(*) AS reports,
    count(*) FILTER (delay < 0) AS negative,
    count(*) FILTER (delay > 30) AS over_30_days,
    quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_days,
    quantile_cont(delay, 0.95) FILTER (delay >= 0) AS p95_days,
    (max(delay) FILTER (delay >= 0))::INT AS max_days
FROM (SELECT *, reported_on - occur_timestamp::DATE AS delay FROM typed_crimes)
WHERE delay IS NOT NULL
GROUP BY 1, 2
