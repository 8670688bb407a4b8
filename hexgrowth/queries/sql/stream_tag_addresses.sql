SELECT change_id, gnaf_pid, changed_at, year_added,
       max(hex_pid) FILTER (level = 0) AS hex_pid_0_3,
       max(hex_pid) FILTER (level = 4) AS hex_pid_4_8,
       max(hex_pid) FILTER (level = 9) AS hex_pid_153_6
FROM valid_changes LEFT JOIN level_cells USING (longitude, latitude)
WHERE change_type <> 'D'
GROUP BY ALL
