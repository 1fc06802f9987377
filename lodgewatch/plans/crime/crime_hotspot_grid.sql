-- uses: typed_crimes
WITH cells AS (
    SELECT
        floor(round(latitude * 1e6) / 5000)::INT AS cell_y, floor(round(longitude * 1e6) / 5000)::INT AS cell_x,
        count(*) AS crimes
    FROM typed_crimes WHERE latitude IS NOT NULL GROUP BY 1, 2
), blocks AS (
    SELECT
        a.*, sum(b.crimes)::BIGINT AS nearby_crimes, count(*) AS k,
        count(*) OVER () AS n, avg(a.crimes) OVER () AS m, stddev_pop(a.crimes) OVER () AS s
    FROM cells a JOIN cells b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(b.cell_x - a.cell_x) <= 1
    GROUP BY a.cell_y, a.cell_x, a.crimes
)
SELECT
    cell_y, cell_x, crimes, nearby_crimes,
    CASE WHEN s > 0 AND k < n THEN (nearby_crimes - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS score
FROM blocks
