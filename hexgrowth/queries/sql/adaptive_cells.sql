SELECT level, x, y, count(*) AS assigned, count(*) FILTER (is_new) AS assigned_new, count_current
FROM (
    FROM placed JOIN counts USING (level, x, y)
    WHERE count_current >= 50 OR level = 9
    QUALIFY level = min(level) OVER (PARTITION BY gid)
)
GROUP BY ALL
