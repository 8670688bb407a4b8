SELECT level, count(x) AS cells,
       coalesce(sum(count_baseline), 0)::BIGINT AS count_baseline,
       coalesce(sum(count_current), 0)::BIGINT AS count_current,
       coalesce(sum(difference), 0)::BIGINT AS difference,
       max(percent) AS max_percent
FROM levels LEFT JOIN growth USING (level)
GROUP BY level
