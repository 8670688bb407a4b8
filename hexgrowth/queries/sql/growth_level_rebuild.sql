SELECT x, y, count_baseline AS count_2012, count_current, difference, percent
FROM growth
WHERE level = 1 AND y < 0
