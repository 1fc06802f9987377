-- uses: parsed_text, crimes_upsert
WITH versions AS (
    SELECT * EXCLUDE (is_old), bool_or(is_old) AS was, bool_or(NOT is_old) AS stands
    FROM (SELECT *, true AS is_old FROM crimes UNION ALL SELECT * EXCLUDE (update_id), false FROM crimes_upsert)
    GROUP BY ALL
), reports AS (
    SELECT
        CASE WHEN as_day IS NULL THEN 'unknown' ELSE date_occ[:7] END AS month, dr_no,
        bool_or(was) AS was, bool_or(stands) AS stands, count(*) AS variants
    FROM versions LEFT JOIN parsed_text ON text = date_occ
    GROUP BY 1, 2
)
SELECT
    month,
    count(*) FILTER (was) AS reports_before,
    count(*) FILTER (stands) AS reports_after,
    count(*) FILTER (NOT was) AS added,
    count(*) FILTER (NOT stands) AS removed,
    count(*) FILTER (variants > 1) AS changed
FROM reports
GROUP BY month
