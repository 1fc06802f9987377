-- All pairs of places within a kilometre, each place with itself included. `metres` is the rounded distance.
-- uses: parsed_places
WITH places AS (SELECT DISTINCT latitude, longitude FROM parsed_places), pairs AS (
    SELECT a.*, b.latitude AS to_latitude, b.longitude AS to_longitude, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_m
    FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
)
SELECT *, round(distance_m, 3) AS metres FROM pairs WHERE metres <= 1000
