SELECT level, x, y, difference, percent, coalesce(old, 0) AS reissued, difference - reissued AS corrected_difference,
       if(count_baseline + reissued = 0, count_current * 100,
          round_even(count_current / (count_baseline + reissued) * 100, 0) - 100)::BIGINT AS corrected_percent,
       corrected_difference > 4 ** level AS still_growth
FROM growth
LEFT JOIN (
    SELECT level, x, y, count(*) AS old
    FROM placed JOIN lineage USING (gid)
    WHERE is_new AND year(origin_date) <= 2012
    GROUP BY ALL
) USING (level, x, y)
