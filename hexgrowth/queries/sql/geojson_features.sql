SELECT request_id, level, x, y, feature
FROM shown JOIN features USING (level, x, y, decimals)
WHERE request_id IS NOT NULL
