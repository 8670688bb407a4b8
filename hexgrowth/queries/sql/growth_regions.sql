WITH RECURSIVE links AS (
    SELECT level, x, y, other_x, other_y FROM touching WHERE least(difference, other_difference) > 4 ** level
),
reached AS (
    SELECT level, x, y, [x, y] AS start FROM growth
    UNION
    SELECT level, other_x, other_y, start FROM reached JOIN links USING (level, x, y) WHERE start < [other_x, other_y]
)
SELECT level, x, y, name[1] AS region_x, name[2] AS region_y, count(*) OVER region AS region_cells,
       (sum(difference) OVER region)::BIGINT AS region_difference
FROM growth JOIN (SELECT level, x, y, min(start) AS name FROM reached GROUP BY ALL) USING (level, x, y)
WINDOW region AS (PARTITION BY level, name)
