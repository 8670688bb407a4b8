SELECT gid, gnaf_pid, level, x, y, count(*) AS watchers
FROM address_principals JOIN level_cells USING (longitude, latitude) JOIN watch_list USING (level, x, y)
GROUP BY ALL
