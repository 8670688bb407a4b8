WITH audited(table_name, key, is_incomplete) AS (
    SELECT 'address_principals', gnaf_pid, latitude IS NULL OR longitude IS NULL FROM address_principals
    UNION ALL
    SELECT 'address_aliases', gnaf_pid, principal_pid IS NULL FROM address_aliases
    UNION ALL
    SELECT 'address_detail', address_detail_pid, date_created IS NULL FROM address_detail
    UNION ALL
    SELECT 'address_hexes', gnaf_pid, year_added IS NULL OR ids IS DISTINCT FROM 10
    FROM joined
    LEFT JOIN (SELECT longitude, latitude, count(*) AS ids FROM level_cells GROUP BY ALL) USING (longitude, latitude)
    UNION ALL
    SELECT 'address_counts', [level, x, y]::TEXT, min_lon IS NULL FROM map_cells
),
keys AS (SELECT table_name, key, count(*) AS copies, count_if(is_incomplete) AS incomplete FROM audited GROUP BY ALL)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
       row_count - count(key) AS surplus_rows, coalesce(sum(incomplete), 0)::BIGINT AS incomplete_rows
FROM unnest(['address_principals', 'address_aliases', 'address_detail', 'address_hexes', 'address_counts'])
    AS names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
