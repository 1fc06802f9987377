-- uses: timed_reports
WITH daily AS (SELECT zip_code, occur_timestamp::DATE AS day, count(*) AS n FROM timed_reports GROUP BY 1, 2),
baselines AS (
    SELECT d.zip_code, d.day, d.n, coalesce(e.n, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily) d
    LEFT JOIN daily e ON e.zip_code = d.zip_code AND e.day = d.day - back
    WHERE d.day - 28 >= (SELECT min(day) FROM daily WHERE zip_code = d.zip_code)
)
SELECT zip_code, day, n AS crimes, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev
FROM baselines
GROUP BY zip_code, day, n
HAVING n >= 3 AND 28 * n > sum(earlier)
    AND (28 * n - sum(earlier)) * (28 * n - sum(earlier))
        > 9 * (28 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
