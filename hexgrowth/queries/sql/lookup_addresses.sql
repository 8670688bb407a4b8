WITH addresses AS (FROM address_principals UNION ALL BY NAME FROM address_aliases),
matches AS (
    SELECT lookup_id, a.* FROM address_lookups JOIN addresses AS a USING (gnaf_pid)
    UNION ALL
    SELECT lookup_id, a.* FROM address_lookups AS l JOIN addresses AS a USING (address, locality_name)
    WHERE l.gnaf_pid IS NULL
)
SELECT lookup_id, m.gnaf_pid, alias_principal, m.address, hex_pid, m.latitude, m.longitude
FROM address_lookups
LEFT JOIN matches AS m USING (lookup_id)
LEFT JOIN finest_cells USING (longitude, latitude)
