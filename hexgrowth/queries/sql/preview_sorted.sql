SELECT row_number() OVER (ORDER BY address NULLS LAST, gid)::INT AS position, gid, gnaf_pid, address, hex_pid
FROM address_principals
LEFT JOIN (FROM position_cells WHERE width_m = 150) USING (longitude, latitude)
WHERE locality_name = 'WYNDARROW'
QUALIFY position <= 100
