SELECT gid, easting, northing
FROM address_principals LEFT JOIN projected USING (longitude, latitude)
