SELECT log_id, level, count(x) AS cells, coalesce(sum(difference), 0)::BIGINT AS new_addresses,
       first(hex_pid ORDER BY difference DESC, x, y) AS top_hex_pid
FROM logged_views LEFT JOIN shown USING (log_id, level)
GROUP BY log_id, level
