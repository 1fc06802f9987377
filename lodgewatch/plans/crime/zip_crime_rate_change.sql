-- uses: silver_crimes
WITH counted AS (
    SELECT
        zip_code,
        count(DISTINCT id_crime) FILTER (occur_timestamp < DATE '2024-07-01' - 365) AS earlier,
        count(DISTINCT id_crime) FILTER (occur_timestamp >= DATE '2024-07-01' - 365) AS recent
    FROM silver_crimes
    WHERE occur_timestamp >= DATE '2024-07-01' - 730 AND occur_timestamp < DATE '2024-07-01'
    GROUP BY zip_code
), wilson AS (
    SELECT
        *, 1.96::DOUBLE AS z, earlier + recent AS n,
        (recent + z * z / 2) / (n + z * z) AS middle,
        z * sqrt(recent * earlier / n + z * z / 4) / (n + z * z) AS margin
    FROM counted
)
SELECT
    zip_code, earlier, recent,
    365 / nullif(earlier, 0) AS days_between_earlier,
    365 / nullif(recent, 0) AS days_between_recent,
    recent / nullif(earlier, 0) AS rate_ratio,
    (middle - margin) / (1 - middle + margin) AS ratio_low,
    if(earlier > 0, (middle + margin) / (1 - middle - margin), NULL) AS ratio_high,
    CASE WHEN ratio_low > 1 THEN 'rising' WHEN ratio_high < 1 THEN 'falling' ELSE 'unclear' END AS trend
FROM wilson
