SELECT x, y, count_baseline, count_new,
       round_even(count_new / (count_baseline + count_new) * 100, 0)::BIGINT AS percent,
       min_lon, min_lat, max_lon, max_lat
FROM counts JOIN rings USING (level, x, y)
WHERE level = 0 AND count_new > 4
