WITH names AS (
    SELECT level, x, y, locality_name
    FROM placed
    WHERE is_new AND locality_name IS NOT NULL
    GROUP BY level, x, y, locality_name
    QUALIFY row_number() OVER (PARTITION BY level, x, y ORDER BY count(*) DESC, locality_name) = 1
)
SELECT level, metric,
       row_number() OVER (PARTITION BY level, metric
                          ORDER BY if(metric = 'percent', percent, 0) DESC, difference DESC, x, y)::INT AS position,
       x, y, difference, percent, locality_name
FROM growth LEFT JOIN names USING (level, x, y), unnest(['difference', 'percent']) AS metrics(metric)
QUALIFY position <= 20
