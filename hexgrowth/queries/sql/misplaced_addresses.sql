SELECT gid, gnaf_pid, locality_pid, distance_m, count(*) OVER (PARTITION BY locality_pid) AS locality_rows
FROM (
    SELECT *, sqrt((easting - median(easting) OVER locality) ** 2
                   + (northing - median(northing) OVER locality) ** 2) AS distance_m
    FROM address_principals JOIN projected USING (longitude, latitude)
    WHERE locality_pid IS NOT NULL
    WINDOW locality AS (PARTITION BY locality_pid)
)
QUALIFY distance_m > 5000 AND distance_m > 10 * median(distance_m) OVER (PARTITION BY locality_pid)
