WITH winners AS (SELECT DISTINCT ON (dr_no) * FROM crime_updates ORDER BY dr_no, received_at DESC, update_id DESC)
SELECT DISTINCT *, NULL::BIGINT AS update_id FROM crimes ANTI JOIN winners USING (dr_no)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, withdrawn) FROM winners WHERE NOT withdrawn
