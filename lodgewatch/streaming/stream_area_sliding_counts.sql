-- uses: typed_crimes
SELECT
    area, opens::TIMESTAMP AS window_start, (opens + 7)::TIMESTAMP AS window_end,
    count(*) AS crimes, count(*) FILTER (serious) AS serious
FROM (SELECT *, occur_timestamp::DATE - unnest(range(7))::INT AS opens FROM typed_crimes)
WHERE area IS NOT NULL AND opens IS NOT NULL
GROUP BY area, opens
