-- uses: typed_listings, zip_figures
WITH observed AS (
    SELECT
        room_type, ln(1 + mtbc_in_days) AS x, ln(price) AS y,
        rank() OVER (PARTITION BY room_type ORDER BY x) + (count(*) OVER (PARTITION BY room_type, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY room_type ORDER BY y) + (count(*) OVER (PARTITION BY room_type, y) - 1) / 2 AS rank_y
    FROM typed_listings JOIN zip_figures USING (zip_code)
    WHERE room_type IS NOT NULL AND price IS NOT NULL AND mtbc_in_days IS NOT NULL
), fitted AS (
    SELECT
        room_type, count(*) AS listings, count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS varies,
        regr_slope(y, x) AS b, corr(x, y) AS r, corr(rank_x, rank_y) AS rho
    FROM observed
    GROUP BY room_type
)
SELECT
    room_type, listings,
    if(varies, b, NULL) AS slope, if(varies, r, NULL) AS pearson, if(varies, rho, NULL) AS spearman
FROM fitted
