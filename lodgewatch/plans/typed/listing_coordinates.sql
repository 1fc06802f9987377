-- uses: parsed_text
SELECT id, y.as_number AS latitude, x.as_number AS longitude
FROM listings JOIN parsed_text y ON y.text = latitude JOIN parsed_text x ON x.text = longitude
WHERE y.as_number IS NOT NULL AND x.as_number IS NOT NULL
