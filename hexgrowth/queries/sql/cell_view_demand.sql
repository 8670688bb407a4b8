SELECT level, x, y, growth.difference, count(log_id) AS views, count(DISTINCT visitor_id) AS visitors,
       max(requested_at) AS last_viewed_at
FROM growth LEFT JOIN (FROM shown WHERE log_id IS NOT NULL) USING (level, x, y)
GROUP BY ALL
