WITH reports AS (
    SELECT DISTINCT dr_no, area, translate(
        trim(regexp_replace(location, '[[:space:]]+', ' ', 'g'), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS block
    FROM crimes
    WHERE area IS NOT NULL AND block != ''
)
SELECT area, block, count(*) AS crimes
FROM reports
GROUP BY area, block
HAVING count(*) * 500 >= (SELECT count(*) FROM reports)
