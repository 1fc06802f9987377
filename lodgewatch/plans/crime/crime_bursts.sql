-- uses: timed_reports
WITH spaced AS (
    SELECT *, coalesce(occur_timestamp - lag(occur_timestamp) OVER in_zip > INTERVAL 6 HOUR, true) AS opens
    FROM timed_reports
    WINDOW in_zip AS (PARTITION BY zip_code ORDER BY occur_timestamp)
)
SELECT
    zip_code, min(occur_timestamp) AS started_at, max(occur_timestamp) AS ended_at, count(*) AS crimes,
    count(DISTINCT crime_code) AS offences
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY zip_code ORDER BY occur_timestamp) AS run FROM spaced)
GROUP BY zip_code, run
HAVING count(*) >= 3
