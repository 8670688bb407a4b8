WITH here AS (SELECT x, y, min(year_added) AS built FROM placed WHERE level = 0 GROUP BY ALL),
beside AS (
    SELECT touching.x, touching.y, min(built) AS built_beside
    FROM touching JOIN here ON level = 0 AND here.x = other_x AND here.y = other_y
    GROUP BY ALL
)
SELECT locality_pid, year_added::INT AS year,
       count(*) FILTER (built < year_added) AS infill,
       count(*) FILTER (built = year_added AND built_beside < year_added) AS fringe,
       count(*) - infill - fringe AS leapfrog
FROM placed JOIN here USING (x, y) LEFT JOIN beside USING (x, y)
WHERE level = 0 AND year_added > 2012
GROUP BY locality_pid, year_added
