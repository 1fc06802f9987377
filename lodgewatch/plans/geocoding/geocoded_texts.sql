-- Each pair of coordinate texts that forms a place, with the register's answer or nulls.
-- uses: parsed_places, register_answers
SELECT * FROM parsed_places LEFT JOIN register_answers USING (latitude, longitude)
