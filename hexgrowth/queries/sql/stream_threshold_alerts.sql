SELECT level, x, y, count(*) AS inserted, min(seen_at) AS first_at,
       list(seen_at ORDER BY seen_at)[(4 ** level + 1)::BIGINT] AS crossed_at
FROM (
    SELECT level, x, y, gnaf_pid, min(changed_at) AS seen_at
    FROM valid_changes JOIN level_cells USING (longitude, latitude)
    WHERE change_type = 'I'
    GROUP BY ALL
)
GROUP BY level, x, y
HAVING inserted > 4 ** level
