-- uses: numbered_sightings
WITH runs AS (
    SELECT id, price, room_type, min(scrape_date) AS valid_from, max(scrape) AS last_scrape
    FROM (
        SELECT *, scrape - row_number() OVER (PARTITION BY id, price, room_type ORDER BY scrape) AS run
        FROM numbered_sightings
    )
    GROUP BY id, price, room_type, run
)
SELECT
    id, (row_number() OVER (PARTITION BY id ORDER BY valid_from))::INT AS version, price, room_type, valid_from,
    (SELECT min(scrape_date) FROM numbered_sightings WHERE scrape = last_scrape + 1) AS valid_to
FROM runs
