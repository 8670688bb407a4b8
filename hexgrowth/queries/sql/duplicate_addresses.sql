SELECT locality_pid, trim(regexp_replace(upper(replace(address, 'ß', 'SS')), ' +', ' ', 'g'), ' ') AS address_key,
       count(DISTINCT gnaf_pid) AS ids, count(*) AS row_count, arg_min(gnaf_pid, gid) AS first_pid,
       count(DISTINCT [x, y]) FILTER (x IS NOT NULL) AS cells
FROM address_principals LEFT JOIN finest_cells USING (longitude, latitude)
WHERE locality_pid IS NOT NULL AND address_key <> ''
GROUP BY locality_pid, address_key
HAVING ids > 1
