WITH disc AS (
    -- Cube coordinates: a step changes two of a, b and -a - b by one.
    SELECT 225 * a AS east, 130 * (a + 2 * b) AS north, (abs(a) + abs(b) + abs(a + b)) // 2 AS steps
    FROM range(-2, 3) AS first(a), range(-2, 3) AS second(b)
    WHERE steps <= 2
)
SELECT (x + east)::INT AS x, (y + north)::INT AS y, count(*)::INT AS occupied,
       sum(count_baseline)::BIGINT AS disc_baseline, sum(difference)::BIGINT AS disc_difference,
       sum(difference * (3 - steps)) / 27 AS smoothed
FROM counts, disc
WHERE level = 0
GROUP BY 1, 2
