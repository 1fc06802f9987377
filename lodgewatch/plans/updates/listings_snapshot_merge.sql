SELECT DISTINCT
    id, name, host_id, neighbourhood, latitude, longitude, room_type, price,
    min(scrape_date) OVER listing AS first_seen,
    max(scrape_date) OVER listing AS last_seen,
    (count(DISTINCT scrape_date) OVER listing)::INT AS scrapes,
    scrape_date = max(scrape_date) OVER () AS active
FROM listing_snapshots
WINDOW listing AS (PARTITION BY id)
QUALIFY scrape_date = last_seen
