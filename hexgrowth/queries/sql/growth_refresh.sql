SELECT level, x, y,
       CASE WHEN old.difference IS NULL THEN 'added' WHEN new.difference IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       old.difference AS old_difference, old.percent AS old_percent,
       new.count_baseline, new.count_current, new.difference, new.percent
FROM growth AS old
FULL JOIN (FROM merged_counts WHERE difference > 4 ** level) AS new USING (level, x, y)
WHERE old.count_baseline IS DISTINCT FROM new.count_baseline OR old.count_current IS DISTINCT FROM new.count_current
