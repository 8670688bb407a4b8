SELECT level, x, y, feature
FROM features
WHERE decimals = CASE WHEN level <= 2 THEN 4 WHEN level <= 5 THEN 3 ELSE 2 END
