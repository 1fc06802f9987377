WITH replies AS (
    SELECT request_id, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS reply
    FROM geocode_replies
)
SELECT
    request_id,
    CASE WHEN json_type(reply, '$.status') = 'VARCHAR' THEN json_extract_string(reply, '$.status') END AS status,
    CASE WHEN reply IS NOT NULL THEN coalesce(json_array_length(reply, '$.results'), 0)::INT END AS result_count,
    CASE WHEN json_type(reply, '$.results[0].formatted_address') = 'VARCHAR'
        THEN json_extract_string(reply, '$.results[0].formatted_address') END AS address,
    nullif(regexp_extract(address, 'CA[[:space:]]([0-9]{5})', 1), '') AS zip_code
FROM replies
