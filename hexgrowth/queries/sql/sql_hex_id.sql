SELECT width_m, coalesce(hex_pid, 'none') AS hex_pid, count(gid) AS principal_rows, count(*) - count(gid) AS alias_rows
FROM (FROM (FROM address_principals UNION ALL BY NAME FROM address_aliases), unnest([150, 300, 1000]) AS w(width_m))
LEFT JOIN position_cells USING (longitude, latitude, width_m)
GROUP BY ALL
