WITH means AS (SELECT level, avg(difference) AS mean FROM counts GROUP BY level),
squares AS (
    SELECT level, count(*) AS n, sum((difference - mean) ** 2) AS squares
    FROM counts JOIN means USING (level) GROUP BY level
),
products AS (
    SELECT level, count(*) AS p, sum((difference - mean) * (other_difference - mean)) AS products
    FROM touching JOIN means USING (level) WHERE [x, y] < [other_x, other_y] GROUP BY level
)
SELECT level, coalesce(n, 0) AS cells, coalesce(p, 0) AS pairs, n / p * products / nullif(squares, 0) AS morans_i
FROM levels LEFT JOIN squares USING (level) LEFT JOIN products USING (level)
