WITH plausible AS MATERIALIZED (FROM survey_points WHERE abs(easting) <= 1e9 AND abs(northing) <= 1e9),
inside AS (
    SELECT *, floor((easting + 3906146) / (3 * q)) - back AS i, floor((northing + 5549514) / h) + up AS j,
           (3 * q * i - 3906146)::INT AS x, (h * j - 5549514)::INT AS y
    FROM plausible, levels, range(2) AS across(back), range(2) AS along(up)
    WHERE (i + j) % 2 = 0 AND abs(northing - y) < h
      AND h * abs(easting - x - 2 * q) + q * abs(northing - y) < 2 * q * h
)
SELECT point_id, level,
       CASE WHEN x IS NOT NULL THEN 'inside'
            WHEN point_id IN (SELECT point_id FROM plausible) THEN 'boundary'
            ELSE 'invalid' END AS status,
       x, y
FROM (FROM survey_points, levels) LEFT JOIN inside USING (point_id, level)
