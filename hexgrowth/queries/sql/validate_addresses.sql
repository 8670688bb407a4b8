SELECT gid, gnaf_pid, unnest([problem FOR problem IN [
    if(length(gnaf_pid) > 16 OR length(alias_principal) <> 1, 'bad_length', NULL),
    if(same_id > 1, 'repeated_id', NULL),
    if(p.latitude IS NULL OR p.longitude IS NULL, 'no_position', NULL),
    if(abs(p.latitude) > 90 OR abs(p.longitude) > 180, 'out_of_range', NULL),
    if(y >= 0, 'undecodable_cell', NULL),
    if(details IS NULL, 'no_detail', NULL),
    if(details > 1, 'repeated_detail', NULL),
    if(details > dates, 'no_date', NULL)
] IF problem IS NOT NULL]) AS problem
FROM (SELECT *, count(*) OVER (PARTITION BY gnaf_pid) AS same_id FROM address_principals) AS p
LEFT JOIN finest_cells USING (longitude, latitude)
LEFT JOIN (
    SELECT address_detail_pid AS gnaf_pid, count(*) AS details, count(date_created) AS dates
    FROM address_detail GROUP BY ALL
) USING (gnaf_pid)
