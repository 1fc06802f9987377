-- Every text that some job reads as a value, with what it means as each type.
WITH texts AS (
    SELECT unnest([lat, lon, date_occ, date_rptd, vict_age]) AS text FROM crimes
    UNION SELECT unnest([lat, lon, date_occ]) FROM crime_updates
    UNION SELECT unnest([id, latitude, longitude, price, host_id, minimum_nights, number_of_reviews]) FROM listings
    UNION SELECT price FROM listing_snapshots
    UNION SELECT unnest([listing_id, id, date, reviewer_id]) FROM listing_comments
), bare AS (
    SELECT text, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS core FROM texts
)
SELECT
    text,
    CASE WHEN regexp_full_match(core, '[+-]?([iI][nN][fF]|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
        THEN try_cast(core AS DOUBLE) END AS as_number,
    CASE WHEN isfinite(as_number) AND as_number > 0 THEN as_number END AS as_price,
    CASE WHEN regexp_full_match(core, '[+-]?[0-9]+') THEN try_cast(core AS BIGINT) END AS as_integer,
    CASE WHEN regexp_full_match(text[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text[:4] != '0000'
        THEN try_cast(text[:10] AS DATE) END AS as_day
FROM bare
