SELECT address_id, nullif(regexp_extract(formatted_address, 'CA[[:space:]]([0-9]{5})', 1), '') AS zip_code
FROM address_points
