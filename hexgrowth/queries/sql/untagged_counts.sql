SELECT level, totals.joined, not_located, totals.joined - not_located - coalesce(in_cells, 0) AS on_edge,
       coalesce(in_cells, 0) - coalesce(on_map, 0) AS suppressed, coalesce(on_map, 0) AS published
FROM levels
LEFT JOIN (SELECT level, sum(count_current)::BIGINT AS in_cells FROM counts GROUP BY level) USING (level)
LEFT JOIN (SELECT level, sum(count_current)::BIGINT AS on_map FROM growth GROUP BY level) USING (level),
(
    SELECT count(*) AS joined, count(*) - count(easting) AS not_located
    FROM joined LEFT JOIN projected USING (longitude, latitude)
) AS totals
