SELECT request_id, v.decimals, count(feature) AS feature_count,
       '{"type":"FeatureCollection","features":['
           || coalesce(string_agg(feature, ',' ORDER BY hex_pid), '') || ']}' AS geojson
FROM valid_views AS v
LEFT JOIN (shown JOIN features USING (level, x, y, decimals)) USING (request_id)
GROUP BY request_id, v.decimals
