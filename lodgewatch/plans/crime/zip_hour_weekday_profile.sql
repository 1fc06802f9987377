-- uses: silver_crimes
WITH hourly AS (
    SELECT zip_code, isodow(occur_timestamp)::INT AS weekday, h, count(*) FILTER (hour(occur_timestamp) = h) AS n
    FROM (SELECT *, unnest(range(24)) AS h FROM silver_crimes WHERE occur_timestamp IS NOT NULL)
    GROUP BY 1, 2, 3
)
SELECT
    zip_code, weekday, sum(n)::BIGINT AS crimes, list(n ORDER BY h) AS by_hour,
    first(h ORDER BY n DESC, h)::INT AS peak_hour,
    sum(n) FILTER (h >= 22 OR h <= 5) / sum(n) AS night_share
FROM hourly
GROUP BY zip_code, weekday
