WITH nearest AS (
    SELECT p.longitude, p.latitude, place_id, place_name,
           sqrt((p.easting - centre.easting) ** 2 + (p.northing - centre.northing) ** 2) AS distance
    FROM projected AS p, (FROM places JOIN projected USING (longitude, latitude)) AS centre
    QUALIFY row_number() OVER (PARTITION BY p.longitude, p.latitude ORDER BY distance, place_id) = 1
)
SELECT *, sum(difference) OVER (PARTITION BY place_id ORDER BY band)
          / nullif(sum(difference) OVER (PARTITION BY place_id), 0) AS cumulative_new_share
FROM (
    SELECT place_id, place_name, least(25, floor(distance / 2000))::INT AS band,
           count(*) FILTER (NOT is_new) AS count_baseline, count(*) FILTER (is_new) AS difference
    FROM joined JOIN nearest USING (longitude, latitude)
    GROUP BY ALL
)
