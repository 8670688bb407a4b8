SELECT x, y,
       sum(if(size = 1, gain, 0))::BIGINT AS new_single,
       sum(if(size BETWEEN 2 AND 9, gain, 0))::BIGINT AS new_small,
       sum(if(size >= 10, gain, 0))::BIGINT AS new_large,
       count(*) FILTER (is_all_new) AS new_sites, max(size) AS largest_site
FROM (
    SELECT x, y, longitude, latitude, count(DISTINCT gnaf_pid) AS size, count(*) FILTER (is_new) AS gain,
           bool_and(is_new) AS is_all_new
    FROM placed WHERE level = 2 GROUP BY ALL
)
GROUP BY x, y
HAVING sum(gain) > 0
