SELECT point_id, lon AS longitude, lat AS latitude
FROM survey_points LEFT JOIN unprojected USING (easting, northing)
