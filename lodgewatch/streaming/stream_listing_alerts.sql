-- uses: parsed_times, parsed_places, place_pairs, typed_listings
SELECT DISTINCT listing_id, dr_no AS id_crime, host_id
FROM crime_updates u
JOIN parsed_times t ON t.date_occ = u.date_occ AND t.clock = coalesce(u.time_occ, '0')
JOIN parsed_places USING (lat, lon)
JOIN place_pairs USING (latitude, longitude)
JOIN typed_listings l ON l.latitude = to_latitude AND l.longitude = to_longitude
WHERE NOT withdrawn AND part_1_2 = '1' AND metres <= 200
    AND happened_at BETWEEN received_at - INTERVAL 7 DAY AND received_at
