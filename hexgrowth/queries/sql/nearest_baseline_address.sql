WITH points AS (FROM first_dated JOIN projected USING (longitude, latitude))
SELECT gid, best[2]::BIGINT AS nearest_gid, sqrt(best[1]) AS distance_m
FROM (
    SELECT new.gid, min([(new.easting - old.easting) ** 2 + (new.northing - old.northing) ** 2, old.gid]) AS best
    FROM (FROM points WHERE year(date_created) > 2012) AS new
    LEFT JOIN (FROM points WHERE year(date_created) <= 2012) AS old ON true
    GROUP BY new.gid
)
