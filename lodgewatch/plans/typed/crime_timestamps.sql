-- uses: parsed_times
SELECT DISTINCT dr_no AS id_crime, happened_at AS occur_timestamp
FROM crimes c LEFT JOIN parsed_times t ON t.date_occ = c.date_occ AND t.clock = coalesce(c.time_occ, '0')
