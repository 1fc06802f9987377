WITH cells AS (
    SELECT 'listings' AS dataset, * FROM listings UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crimes', * FROM crimes UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'comments', * FROM listing_comments UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    dataset,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS nulls,
    count(*) FILTER (lower(core) IN ('', 'none', 'nan', 'n/a')) AS placeholders,
    count(*) FILTER (regexp_full_match(core, '[+-]?([iI][nN][fF]|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'))
        AS numbers,
    count(DISTINCT text) AS distinct_values,
    max(length(text))::INT AS max_length
FROM (SELECT *, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS core FROM cells)
GROUP BY dataset, column_name
