SELECT level, x, y, coalesce(count_baseline, 0) + coalesce(retired, 0) AS opening,
       coalesce(difference, 0) AS gained, coalesce(retired, 0) AS lost, gained - lost AS net,
       net / nullif(opening, 0) AS net_rate
FROM counts
FULL JOIN (
    SELECT level, x, y, count(DISTINCT gnaf_pid) AS retired
    FROM address_history JOIN level_cells USING (longitude, latitude)
    WHERE year(date_created) <= 2012 AND year(date_retired) >= 2013
    GROUP BY ALL
) USING (level, x, y)
WHERE gained > 0 OR lost > 0
