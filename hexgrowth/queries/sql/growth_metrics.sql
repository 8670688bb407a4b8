SELECT level, x, y, count_baseline, count_current, difference, percent, difference > 4 ** level AS is_growth
FROM counts
