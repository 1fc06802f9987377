-- uses: address_zip_codes
WITH points AS (
    SELECT *,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0), false) AS placed
    FROM address_points JOIN address_zip_codes USING (address_id)
), candidates AS MATERIALIZED (
    SELECT * FROM points WHERE placed AND location_type = 'RANGE_INTERPOLATED'
), majorities AS (
    SELECT a.address_id, b.zip_code AS local_zip
    FROM candidates a JOIN candidates b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
    WHERE a.address_id <> b.address_id AND b.zip_code IS NOT NULL AND round(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))), 3) <= 250
    GROUP BY a.address_id, b.zip_code
    QUALIFY count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY a.address_id)
)
SELECT
    address_id, if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
    zip_code, local_zip,
    CASE
        WHEN NOT placed THEN 'no_place'
        WHEN location_type IS DISTINCT FROM 'RANGE_INTERPOLATED' THEN 'other_type'
        WHEN address_id NOT IN (SELECT min(address_id) FROM candidates GROUP BY latitude, longitude) THEN 'shadowed'
        WHEN formatted_address IS NULL THEN 'no_address'
        WHEN zip_code IS NULL THEN 'no_zip'
        WHEN local_zip <> zip_code THEN 'stray_zip'
        ELSE 'ok'
    END AS verdict
FROM points LEFT JOIN majorities USING (address_id)
