SELECT point_id, x, y, CASE sign(outside) WHEN -1 THEN 'inside' WHEN 0 THEN 'boundary' ELSE 'outside' END AS relation
FROM (
    SELECT point_id,
           (450 * (floor((round_even(easting, 0) + 3906146) / 450) + across) - 3906146 + 225 * shifted)::INT AS x,
           (260 * (floor((round_even(northing, 0) + 5549514) / 260) + up) - 5549514 + 130 * shifted)::INT AS y,
           easting - x AS east, northing - y AS north,
           [0, 75, 225, 300, 225, 75, 0] AS xs, [0, 130, 130, 0, -130, -130, 0] AS ys
    FROM survey_points, range(-1, 2) AS a(across), range(-1, 2) AS u(up), range(2) AS s(shifted)
    WHERE abs(easting) <= 1e9 AND abs(northing) <= 1e9
),
LATERAL (
    SELECT list_max([(xs[k + 1] - xs[k]) * (north - ys[k]) - (ys[k + 1] - ys[k]) * (east - xs[k])
                     FOR k IN range(1, 7)]) AS outside
)
