SELECT level, x, y, vertex, lon, lat
FROM vertices
SEMI JOIN (FROM watch_list WHERE on_grid) USING (level, x, y)
LEFT JOIN unprojected USING (easting, northing)
