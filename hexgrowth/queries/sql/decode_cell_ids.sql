SELECT watch_id, x, y, on_grid FROM watch_list
