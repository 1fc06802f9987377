-- uses: typed_crimes
WITH spaced AS (
    SELECT *, coalesce(occur_timestamp - lag(occur_timestamp) OVER alike > INTERVAL 30 MINUTE, true) AS opens
    FROM typed_crimes
    WHERE latitude IS NOT NULL AND crime_code IS NOT NULL AND occur_timestamp IS NOT NULL
    WINDOW alike AS (PARTITION BY latitude, longitude, crime_code ORDER BY occur_timestamp)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY latitude, longitude, crime_code ORDER BY occur_timestamp) AS run
    FROM spaced
)
SELECT
    id_crime,
    first(id_crime) OVER incident AS incident_id,
    count(*) OVER (PARTITION BY latitude, longitude, crime_code, run) AS reports,
    date_diff('minute', first(occur_timestamp) OVER incident, occur_timestamp) AS minutes_after_first
FROM numbered
WINDOW incident AS (PARTITION BY latitude, longitude, crime_code, run ORDER BY occur_timestamp, id_crime)
QUALIFY reports > 1
