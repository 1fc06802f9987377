-- uses: typed_crimes, place_pairs
WITH RECURSIVE places AS (
    SELECT latitude, longitude, count(*) AS crimes, min(id_crime) AS name
    FROM typed_crimes WHERE latitude IS NOT NULL GROUP BY 1, 2
), neighbours AS MATERIALIZED (
    SELECT a.name, b.name AS other, b.crimes AS weight, metres
    FROM places a JOIN place_pairs USING (latitude, longitude)
    JOIN places b ON b.latitude = to_latitude AND b.longitude = to_longitude
    WHERE metres <= 150
), cores AS MATERIALIZED (
    SELECT name FROM neighbours GROUP BY name HAVING sum(weight) >= 50
), clusters(other, cluster_id) USING KEY (other) AS (
    SELECT name, name FROM cores
    UNION ALL
    SELECT known.other, min(front.cluster_id)
    FROM clusters front
    JOIN neighbours ON neighbours.name = front.other
    JOIN recurring.clusters known ON known.other = neighbours.other
    GROUP BY known.other
    HAVING min(front.cluster_id) < min(known.cluster_id)
), nearest AS (
    SELECT DISTINCT ON (name) name, other, cluster_id
    FROM neighbours JOIN clusters USING (other) ORDER BY name, other != name, metres, cluster_id
)
SELECT
    latitude, longitude, crimes,
    CASE WHEN other = name THEN 'core' WHEN other != name THEN 'border' ELSE 'noise' END AS role, cluster_id
FROM places LEFT JOIN nearest USING (name)
