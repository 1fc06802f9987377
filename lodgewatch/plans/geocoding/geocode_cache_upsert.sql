-- uses: geocode_reply_addresses
SELECT DISTINCT ON (latitude, longitude) latitude, longitude, request_id, requested_at, address, zip_code
FROM geocode_replies JOIN geocode_reply_addresses USING (request_id)
WHERE status IN ('OK', 'ZERO_RESULTS')
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
ORDER BY latitude, longitude, requested_at DESC, request_id DESC
