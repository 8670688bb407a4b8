SELECT x, y, count(gid) AS addresses, addresses / (6 * 2400 * 4157 / 1e6) AS per_km2
FROM (
    SELECT (7200 * i - 3906146)::INT AS x, (4157 * j - 5549514)::INT AS y
    FROM range(1000) AS across(i), range(1200) AS up(j)
    WHERE (i + j) % 2 = 0 AND x BETWEEN -2000000 AND 2200000 AND y BETWEEN -4900000 AND -1000000
)
LEFT JOIN (FROM address_principals JOIN level_cells USING (longitude, latitude) WHERE level = 5) USING (x, y)
GROUP BY x, y
