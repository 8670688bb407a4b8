WITH moments AS (
    SELECT level, count(*) AS n, avg(difference) AS m, stddev_pop(difference) AS s FROM counts GROUP BY ALL
),
windows AS (
    SELECT level, x, y, difference, (1 + count(other_x))::INT AS window_cells,
           (difference + coalesce(sum(other_difference), 0))::BIGINT AS window_difference
    FROM counts LEFT JOIN touching USING (level, x, y, difference)
    GROUP BY level, x, y, difference
)
SELECT windows.*, (window_difference - m * window_cells)
                  / nullif(s * sqrt((n * window_cells - window_cells ** 2) / nullif(n - 1, 0)), 0) AS z_score
FROM windows JOIN moments USING (level)
WHERE z_score > 1.96
