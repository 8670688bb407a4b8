SELECT level, x, y, count_baseline, count_current, difference, percent FROM growth
