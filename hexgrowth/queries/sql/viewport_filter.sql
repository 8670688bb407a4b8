SELECT x, y, hex_pid, percent, difference
FROM map_cells
WHERE level = 0 AND min_lon <= 150.44 AND max_lon >= 150.38 AND min_lat <= -32.62 AND max_lat >= -32.66
  AND NOT list_bool_or([
      list_bool_and([(ring[k + 1].lon - ring[k].lon) * (corner[2] - ring[k].lat)
                     > (ring[k + 1].lat - ring[k].lat) * (corner[1] - ring[k].lon)
                     FOR corner IN [[150.38, -32.66], [150.38, -32.62], [150.44, -32.66], [150.44, -32.62]]])
      FOR k IN range(1, 7)])
