SELECT
    coalesce(nullif(area, ''), 'unknown') AS area, 1 AS files, count(*) AS records,
    min(nullif(dr_no, '')) AS first_id, max(nullif(dr_no, '')) AS last_id
FROM crimes
GROUP BY 1
