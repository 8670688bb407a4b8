SELECT zoom, tile_x, tile_y, count(*) AS feature_count,
       '{"type":"FeatureCollection","features":[' || string_agg(feature, ',' ORDER BY hex_pid) || ']}' AS geojson
FROM shown JOIN features USING (level, x, y, decimals)
WHERE tile_x IS NOT NULL
GROUP BY zoom, tile_x, tile_y
