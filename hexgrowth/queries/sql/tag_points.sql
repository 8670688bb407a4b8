SELECT gnaf_pid, alias_principal, x, y, hex_pid
FROM (FROM address_principals UNION ALL BY NAME FROM address_aliases)
LEFT JOIN (FROM position_cells WHERE width_m = 1000) USING (longitude, latitude)
