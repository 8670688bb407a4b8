SELECT gid, gnaf_pid, level, x, y, hex_pid
FROM (FROM address_principals, levels) LEFT JOIN level_cells USING (longitude, latitude, level)
