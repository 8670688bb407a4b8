-- The tagged table without its surrogate key, which is free.
SELECT gnaf_pid, alias_principal, year_added, joined.latitude, joined.longitude,
       ids[0] AS hex_pid_0_3, ids[1] AS hex_pid_0_6, ids[2] AS hex_pid_1_2, ids[3] AS hex_pid_2_4,
       ids[4] AS hex_pid_4_8, ids[5] AS hex_pid_9_6, ids[6] AS hex_pid_19_2, ids[7] AS hex_pid_38_4,
       ids[8] AS hex_pid_76_8, ids[9] AS hex_pid_153_6
FROM joined
LEFT JOIN (SELECT longitude, latitude, map(list(level), list(hex_pid)) AS ids FROM level_cells GROUP BY ALL)
    USING (longitude, latitude)
