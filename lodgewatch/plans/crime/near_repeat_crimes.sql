-- uses: typed_crimes, place_pairs
SELECT
    c.id_crime,
    count(e.id_crime) AS forerunners,
    count(*) FILTER (e.latitude = c.latitude AND e.longitude = c.longitude) AS same_place,
    min(date_diff('minute', e.occur_timestamp, c.occur_timestamp)) AS minutes_since_last
FROM typed_crimes c
JOIN place_pairs USING (latitude, longitude)
LEFT JOIN typed_crimes e
    ON e.latitude = to_latitude AND e.longitude = to_longitude AND e.crime_code = c.crime_code
    AND e.occur_timestamp < c.occur_timestamp AND e.occur_timestamp >= c.occur_timestamp - INTERVAL 14 DAY
WHERE metres <= 200 AND c.crime_code IS NOT NULL AND c.occur_timestamp IS NOT NULL
GROUP BY c.id_crime
