WITH cells AS (
    SELECT floor(longitude * 1024)::INT AS cell_x, floor(latitude * 1024)::INT AS cell_y,
        count(DISTINCT bin) FILTER (no_electricity OR basement_flooded OR roof_damaged) AS n_damaged,
        count(*) OVER () AS n, avg(n_damaged) OVER () AS m, stddev_pop(n_damaged) OVER () AS s
    FROM valid_reports
    GROUP BY cell_x, cell_y
), blocks AS (
    SELECT c.*, count(*) AS w, sum(o.n_damaged) AS total
    FROM cells c
    JOIN cells o ON o.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND o.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, n_damaged, w::INT AS n_cells,
    CASE WHEN s > 0 AND w < n THEN (total - m * w) / (s * sqrt(w * (n - w) / (n - 1))) END AS z_score,
    (z_score > 1.96) IS TRUE AS is_hot
FROM blocks
