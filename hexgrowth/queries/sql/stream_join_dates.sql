SELECT gid, gnaf_pid, year_added, hex_pid FROM joined LEFT JOIN finest_cells USING (longitude, latitude)
