SELECT row_number() OVER (ORDER BY x, y)::INT AS position, x, y, count_baseline, count_current, difference, percent
FROM growth
WHERE level = 0
QUALIFY position <= 1000
