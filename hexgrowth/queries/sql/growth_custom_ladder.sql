SELECT ladder.level, width_m, width_label, x, y,
       count(*) FILTER (NOT is_new) AS count_baseline, count(*) AS count_current,
       count(*) FILTER (is_new) AS difference,
       if(count_baseline = 0, count_current * 100,
          round_even(count_current / count_baseline * 100, 0) - 100)::BIGINT AS percent
FROM joined
JOIN position_cells USING (longitude, latitude)
JOIN (VALUES (0, 300, '0_3'), (1, 900, '0_9'), (2, 2700, '2_7'), (3, 8100, '8_1'), (4, 24300, '24_3'))
    AS ladder(level, width_m, width_label) USING (width_m)
GROUP BY ladder.level, width_m, width_label, x, y
HAVING difference > 4 ** ladder.level
