SELECT watch_id, wkt FROM watch_list LEFT JOIN rings USING (level, x, y)
