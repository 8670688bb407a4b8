WITH years AS (SELECT range::INT AS baseline_year FROM range(2008, 2018)),
gains AS (
    SELECT baseline_year, level, x, y, count(*) AS gain
    FROM placed, years
    WHERE year_added IS NULL OR year_added > baseline_year
    GROUP BY ALL
)
SELECT baseline_year, factor, level,
       count(*) FILTER (gain > factor ** level) AS cells_kept,
       count(*) FILTER (gain <= factor ** level) AS cells_hidden,
       coalesce(sum(gain) FILTER (gain > factor ** level), 0)::BIGINT AS new_kept,
       coalesce(sum(gain) FILTER (gain <= factor ** level), 0)::BIGINT AS new_hidden
FROM (FROM years, levels, unnest([1, 2, 4]) AS factors(factor)) LEFT JOIN gains USING (baseline_year, level)
GROUP BY baseline_year, factor, level
