SELECT request_id, count(gid) FILTER (NOT is_new) AS count_baseline, count(gid) AS count_current,
       count(gid) FILTER (is_new) AS difference, coalesce(any_value(shown_difference), 0) AS shown_difference
FROM valid_views
LEFT JOIN (SELECT request_id, sum(difference)::BIGINT AS shown_difference FROM shown GROUP BY ALL) USING (request_id)
LEFT JOIN (FROM joined SEMI JOIN projected USING (longitude, latitude))
    ON longitude::DOUBLE BETWEEN west AND east AND latitude::DOUBLE BETWEEN south AND north
GROUP BY request_id
