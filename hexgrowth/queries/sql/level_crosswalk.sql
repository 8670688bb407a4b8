SELECT *, addresses / sum(addresses) OVER (PARTITION BY level, x, y) AS weight,
       row_number() OVER (PARTITION BY level, x, y ORDER BY addresses DESC, coarse_x, coarse_y) = 1 AS is_main
FROM (
    SELECT fine.level, fine.x, fine.y, coarse.x AS coarse_x, coarse.y AS coarse_y, count(*) AS addresses
    FROM address_principals
    JOIN level_cells AS fine USING (longitude, latitude)
    JOIN level_cells AS coarse USING (longitude, latitude)
    WHERE coarse.level = fine.level + 1
    GROUP BY ALL
)
