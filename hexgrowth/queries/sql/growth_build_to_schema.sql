SELECT 'address_counts_' || replace((levels.width_m / 1000)::TEXT, '.', '_') AS table_name,
       x, y, count_baseline AS count_2012, count_current, difference, percent, wkt AS geom, tagged_rows
FROM levels
LEFT JOIN map_cells USING (level)
LEFT JOIN (SELECT level AS id_level, x || y AS id, count(*) AS tagged_rows FROM placed GROUP BY ALL)
    ON id_level = level AND id = x || y
