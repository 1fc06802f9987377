-- uses: typed_listings
WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT host_id, translate(
        regexp_replace(license, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS licence
    FROM typed_listings WHERE host_id IS NOT NULL AND regexp_matches(license, '[0-9]')
), hosts AS (
    SELECT host_id, count(*) AS n FROM typed_listings WHERE host_id IS NOT NULL GROUP BY host_id
), reach(origin, host_id) AS (
    SELECT host_id, host_id FROM hosts
    UNION SELECT origin, b.host_id FROM reach JOIN held a USING (host_id) JOIN held b USING (licence)
)
SELECT
    host_id, network_id,
    count(*) OVER (PARTITION BY network_id) AS network_hosts,
    (sum(n) OVER (PARTITION BY network_id))::BIGINT AS network_listings
FROM hosts JOIN (SELECT host_id, min(origin) AS network_id FROM reach GROUP BY host_id) USING (host_id)
