SELECT scope, if(scope = 'all', NULL, state_code) AS state_code,
       if(scope = 'locality', locality_pid, NULL) AS locality_pid,
       count(*) FILTER (NOT is_new) AS count_baseline, count(*) AS count_current,
       count(*) FILTER (is_new) AS difference,
       if(count_baseline = 0, count_current * 100,
          round_even(count_current / count_baseline * 100, 0) - 100)::BIGINT AS percent,
       count(level) FILTER (is_new) AS mapped_new
FROM joined
LEFT JOIN finest_cells USING (longitude, latitude)
LEFT JOIN (SELECT level, x, y FROM growth WHERE level = 0) USING (x, y),
unnest(['locality', 'state', 'all']) AS scopes(scope)
GROUP BY 1, 2, 3
