SELECT gnaf_pid, year_added, merged.latitude, merged.longitude, hex_pid AS hex_pid_0_3, change_id
FROM merged LEFT JOIN finest_cells USING (longitude, latitude)
