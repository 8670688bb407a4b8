SELECT log_id, CASE WHEN is_ok THEN 'ok' WHEN is_data THEN 'invalid' ELSE 'other' END AS status,
       west, south, east, north, zoom, level, width_m, decimals
FROM request_values LEFT JOIN logged_views USING (log_id) LEFT JOIN levels USING (level)
