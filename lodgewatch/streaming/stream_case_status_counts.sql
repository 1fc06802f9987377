-- uses: crimes_upsert
SELECT area, status, count(*) AS reports, count(update_id) AS updated FROM crimes_upsert GROUP BY area, status
