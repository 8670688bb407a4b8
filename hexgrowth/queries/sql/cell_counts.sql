SELECT level, x, y, count_baseline, count_new, difference - count_new AS count_undated, count_current, difference
FROM counts
