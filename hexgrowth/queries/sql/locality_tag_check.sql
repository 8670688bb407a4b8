SELECT gid, gnaf_pid, alias_principal, address, hex_pid, p.latitude, p.longitude
FROM address_principals AS p
LEFT JOIN (FROM position_cells WHERE width_m = 150) USING (longitude, latitude)
WHERE locality_name = 'WYNDARROW'
