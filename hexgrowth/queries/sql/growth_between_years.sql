SELECT level, x, y, count(*) FILTER (NOT is_new) AS count_baseline, count(*) AS count_current,
       count(*) FILTER (is_new) AS difference,
       if(count_baseline = 0, count_current * 100,
          round_even(count_current / count_baseline * 100, 0) - 100)::BIGINT AS percent
FROM placed
WHERE date_created <= DATE '2015-12-31'
GROUP BY level, x, y
HAVING difference > 4 ** level
