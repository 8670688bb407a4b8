SELECT level, x, y, count_baseline, count_current, difference, percent, min_lon, min_lat, max_lon, max_lat
FROM map_cells
