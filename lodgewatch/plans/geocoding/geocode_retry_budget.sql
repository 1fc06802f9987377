-- uses: parsed_places
WITH needed AS (
    SELECT p.latitude, p.longitude, count(*) AS feed_rows
    FROM (SELECT lat, lon FROM crimes UNION ALL SELECT latitude, longitude FROM listings)
    JOIN parsed_places p USING (lat, lon)
    GROUP BY ALL
), judged AS (
    SELECT latitude, longitude, feed_rows, json_extract_string(try_cast(body AS JSON), '$.status') AS status,
        row_number() OVER (PARTITION BY latitude, longitude ORDER BY reply_id) AS attempt,
        CASE
            WHEN status_code IN (401, 403, 429) THEN 'refused'
            WHEN status_code <> 200 THEN 'failed'
            WHEN status IN ('OK', 'ZERO_RESULTS') THEN 'answered'
            WHEN status IN ('OVER_QUERY_LIMIT', 'OVER_DAILY_LIMIT', 'REQUEST_DENIED') THEN 'refused'
            ELSE 'failed'
        END AS outcome
    FROM service_replies JOIN needed USING (latitude, longitude)
), asked AS (
    FROM judged
    WINDOW place AS (PARTITION BY latitude, longitude)
    QUALIFY attempt <= coalesce(min(attempt) FILTER (outcome = 'answered') OVER place, attempt)
)
SELECT
    attempt, count(*) AS requests, count(*) FILTER (outcome = 'answered') AS answered,
    count(*) FILTER (outcome = 'refused') AS refused, count(*) FILTER (outcome = 'failed') AS failed,
    sum(if(outcome = 'answered', feed_rows, 0))::BIGINT AS rows_served,
    (sum(requests) OVER (ORDER BY attempt))::BIGINT AS requests_so_far,
    (sum(answered) OVER (ORDER BY attempt))::BIGINT AS answered_so_far
FROM asked
GROUP BY attempt
