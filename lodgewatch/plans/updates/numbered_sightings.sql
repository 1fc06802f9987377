-- One row per listing and scrape, with the scrape's number and the price as a value.
-- uses: parsed_text
SELECT DISTINCT
    id, scrape_date, dense_rank() OVER (ORDER BY scrape_date) AS scrape, as_price AS price, room_type, neighbourhood
FROM listing_snapshots LEFT JOIN parsed_text ON text = price
