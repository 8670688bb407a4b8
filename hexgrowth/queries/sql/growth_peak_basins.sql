WITH RECURSIVE uphill AS (
    SELECT [x, y] AS cell, min([-other_difference, other_x, other_y])[2:3]::INT[] AS higher
    FROM touching
    WHERE level = 0 AND [-other_difference, other_x, other_y] < [-difference, x, y]
    GROUP BY cell
),
climbs AS (
    SELECT x, y, difference, [x, y] AS cell, 0 AS moves FROM counts WHERE level = 0 AND difference > 0
    UNION ALL
    SELECT x, y, difference, higher, moves + 1 FROM climbs JOIN uphill USING (cell)
)
SELECT x, y, cell[1] AS peak_x, cell[2] AS peak_y, moves, count(*) OVER basin AS basin_cells,
       (sum(difference) OVER basin)::BIGINT AS basin_difference
FROM climbs ANTI JOIN uphill USING (cell)
WINDOW basin AS (PARTITION BY cell)
