WITH RECURSIVE used AS MATERIALIZED (
    SELECT DISTINCT dr_no, unnest(regexp_extract_all(mocodes, '[^[:space:]]+')) AS code FROM crimes
), total AS MATERIALIZED (
    SELECT count(DISTINCT dr_no) FROM used
), contained(dr_no, codes) AS (
    SELECT DISTINCT dr_no, []::VARCHAR[] FROM used
    UNION ALL
    SELECT dr_no, codes || [code]
    FROM contained JOIN used USING (dr_no)
    WHERE code > coalesce(codes[-1], '')
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(5, (FROM total) / 200)
)
SELECT
    array_to_string(codes, ' ') AS methods, len(codes)::INT AS size,
    count(*) AS reports, count(*) / (FROM total) AS support
FROM contained
WHERE len(codes) > 0
GROUP BY codes
