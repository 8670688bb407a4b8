SELECT watch_id, CASE WHEN NOT on_grid THEN 'invalid' WHEN percent IS NULL THEN 'absent' ELSE 'found' END AS status,
       count_baseline, count_current, difference, percent
FROM watch_list LEFT JOIN growth USING (level, x, y)
