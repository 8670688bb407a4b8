SELECT x, y, count_baseline, count_current, difference FROM merged_counts WHERE level = 0
