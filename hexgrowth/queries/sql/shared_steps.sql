-- Named steps that every statement in this folder can use. Those that it does not use are not run.
widths AS (
    SELECT level::INT AS level, width_m::INT AS width_m,
           floor(width_m / 4)::BIGINT AS q, ceil(width_m / 4 * sqrt(3))::BIGINT AS h
    FROM (
        SELECT range AS level, 300 * 2 ** range AS width_m FROM range(10)
        UNION ALL
        SELECT NULL, unnest([150, 900, 1000, 2700, 8100, 24300])
    )
),
levels AS (SELECT * FROM widths WHERE level IS NOT NULL),
albers AS (
    SELECT 6378137::DOUBLE AS a, 0.006694380022900787::DOUBLE AS e2, sqrt(e2) AS e,
           -0.44847899716830203::DOUBLE AS n, 1.1805242276692356::DOUBLE AS c, a * sqrt(c) / n AS rho0
),

-- Map requests.
request_values AS (
    SELECT *,
           split_part(request_url, '?', 1) = '/get-data' AS is_data,
           string_split(substr(request_url, 11), '&') AS parts,
           [try(url_decode([substr(part, length(name) + 2) FOR part IN parts IF starts_with(part, name || '=')][1]))
            FOR name IN ['ml', 'mb', 'mr', 'mt', 'z']] AS texts,
           [try_cast(text AS DOUBLE) FOR text IN texts[1:4]
            IF regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(text AS DOUBLE))] AS sides,
           is_data AND len(sides) = 4 AND regexp_full_match(texts[5], '-?[0-9]{1,9}') AS is_ok
    FROM (SELECT DISTINCT * FROM request_log)
),
zooms AS (
    SELECT range::INT AS zoom, greatest(0, 13 - zoom)::INT AS level,
           CASE WHEN zoom <= 7 THEN 2 WHEN zoom <= 10 THEN 3 WHEN zoom <= 13 THEN 4 ELSE 5 END AS decimals
    FROM range(4, 16)
),
logged_views AS (
    SELECT log_id, visitor_id, requested_at, received_at, zooms.*,
           least(sides[1], sides[3]) AS west, least(sides[2], sides[4]) AS south,
           greatest(sides[1], sides[3]) AS east, greatest(sides[2], sides[4]) AS north
    FROM request_values JOIN zooms ON zoom = least(15, greatest(4, try_cast(texts[5] AS INT)))
    WHERE is_ok
),
punctual_views AS (SELECT * FROM logged_views WHERE epoch_us(received_at) - epoch_us(requested_at) <= 86400e6),
valid_views AS (
    SELECT request_id, theme, zooms.*,
           least(v.west, v.east) AS west, least(v.south, v.north) AS south,
           greatest(v.west, v.east) AS east, greatest(v.south, v.north) AS north
    FROM viewports AS v JOIN zooms ON zooms.zoom = least(15, greatest(4, v.zoom))
    WHERE v.zoom IS NOT NULL AND isfinite(v.west) AND isfinite(v.south) AND isfinite(v.east) AND isfinite(v.north)
),

-- Every position in use, in metres and with its cell at each width.
positions AS (
    SELECT longitude::DOUBLE AS longitude, latitude::DOUBLE AS latitude FROM address_principals
    UNION SELECT longitude, latitude FROM address_aliases
    UNION SELECT longitude, latitude FROM address_history
    UNION SELECT longitude, latitude FROM address_changes
    UNION SELECT longitude, latitude FROM places
    UNION SELECT (west + east) / 2, (south + north) / 2 FROM logged_views
),
projected AS (
    SELECT longitude, latitude, rho * sin(theta) AS easting, rho0 - rho * cos(theta) AS northing
    FROM (
        SELECT *, sin(radians(latitude)) AS s,
               (1 - e2) * (s / (1 - e2 * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) AS area,
               a * sqrt(c - n * area) / n AS rho,
               n * radians(longitude - 132 + if(longitude < -48, 360, 0)) AS theta
        FROM positions, albers
        WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
    )
),
position_cells AS (
    SELECT longitude, latitude, level, width_m, x::INT AS x, y::INT AS y, x::INT || '' || y::INT AS hex_pid
    FROM (
        SELECT *, floor((easting + 3906146) / (3 * q)) - back AS i, floor((northing + 5549514) / h) + up AS j,
               3 * q * i - 3906146 AS x, h * j - 5549514 AS y
        FROM projected, widths, range(2) AS across(back), range(2) AS along(up)
    )
    WHERE (i + j) % 2 = 0 AND abs(northing - y) < h
      AND h * abs(easting - x - 2 * q) + q * abs(northing - y) < 2 * q * h
),
level_cells AS (SELECT * EXCLUDE (width_m) FROM position_cells WHERE level IS NOT NULL),
finest_cells AS (SELECT * EXCLUDE (level) FROM level_cells WHERE level = 0),

-- Addresses, their dates and their counts.
joined AS (
    SELECT p.*, date_created, year(date_created)::SMALLINT AS year_added, coalesce(year_added > 2012, true) AS is_new
    FROM address_principals AS p JOIN address_detail ON gnaf_pid = address_detail_pid
),
first_dated AS (SELECT * EXCLUDE (date_created, year_added, is_new), min(date_created) AS date_created
                FROM joined WHERE date_created IS NOT NULL GROUP BY ALL),
placed AS (SELECT joined.*, level, x, y FROM joined JOIN level_cells USING (longitude, latitude)),
counts AS (
    SELECT level, x, y,
           count(*) FILTER (NOT is_new) AS count_baseline, count(*) AS count_current,
           count(*) FILTER (year_added > 2012) AS count_new, count(*) FILTER (is_new) AS difference,
           if(count_baseline = 0, count_current * 100,
              round_even(count_current / count_baseline * 100, 0) - 100)::BIGINT AS percent
    FROM placed GROUP BY level, x, y
),
growth AS (SELECT * EXCLUDE (count_new) FROM counts WHERE difference > 4 ** level),
touching AS (
    SELECT level, one.x, one.y, one.difference, other.x AS other_x, other.y AS other_y,
           other.difference AS other_difference
    FROM (
        SELECT counts.*, x + 3 * q * step[1] AS next_x, y + h * step[2] AS next_y
        FROM counts JOIN levels USING (level), unnest([[0, 2], [0, -2], [1, 1], [1, -1], [-1, 1], [-1, -1]]) AS s(step)
    ) AS one
    JOIN counts AS other USING (level)
    WHERE other.x = next_x AND other.y = next_y
),

-- The change feed.
valid_changes AS (
    SELECT DISTINCT *, year(date_created)::SMALLINT AS year_added FROM address_changes
    WHERE change_type IN ('I', 'U', 'D') AND gnaf_pid IS NOT NULL AND changed_at IS NOT NULL
),
merged AS (
    SELECT gnaf_pid, year_added, latitude, longitude, NULL::BIGINT AS change_id
    FROM joined ANTI JOIN valid_changes USING (gnaf_pid)
    UNION ALL
    SELECT gnaf_pid, year_added, latitude, longitude, change_id FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY gnaf_pid ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'D'
),
merged_counts AS (
    SELECT level, x, y, count(*) FILTER (year_added <= 2012) AS count_baseline, count(*) AS count_current,
           count_current - count_baseline AS difference,
           if(count_baseline = 0, count_current * 100,
              round_even(count_current / count_baseline * 100, 0) - 100)::BIGINT AS percent
    FROM merged JOIN level_cells USING (longitude, latitude) GROUP BY level, x, y
),

-- The watch list.
watch_list AS (
    SELECT watch_id, hex_level AS level, if(second IS NULL, NULL, first) AS x, if(first IS NULL, NULL, second) AS y,
           coalesce((x + 3906146::BIGINT) % (3 * q) = 0 AND (y + 5549514::BIGINT) % h = 0
                    AND ((x + 3906146::BIGINT) // (3 * q) + (y + 5549514::BIGINT) // h) % 2 = 0, false) AS on_grid
    FROM (
        SELECT *, try_cast(regexp_extract(hex_pid, '^(-?[0-9]+)-[0-9]+$', 1) AS INT) AS first,
               try_cast(regexp_extract(hex_pid, '^-?[0-9]+(-[0-9]+)$', 1) AS INT) AS second
        FROM watched_cells
    )
    LEFT JOIN levels ON levels.level = hex_level
),

-- Outlines in degrees, with the latitude found by Newton's method.
vertices AS (
    SELECT level, x, y, vertex::INT AS vertex,
           (x + q * [0, 1, 3, 4, 3, 1, 0][vertex + 1])::DOUBLE AS easting,
           (y + h * [0, 1, 1, 0, -1, -1, 0][vertex + 1])::DOUBLE AS northing
    FROM (SELECT level, x, y FROM growth UNION SELECT level, x, y FROM watch_list WHERE on_grid)
    JOIN levels USING (level), range(7) AS corners(vertex)
),
unprojected AS (
    SELECT easting, northing, 132 + east - if(east > 48, 360, 0) AS lon,
           degrees(asin(list_reduce([0::DOUBLE FOR step IN range(9)], lambda s, step:
               s + (1 - e2 * s * s) ** 2 / 2
                   * (area / (1 - e2) - s / (1 - e2 * s * s) + ln((1 - e * s) / (1 + e * s)) / (2 * e))))) AS lat
    FROM (
        SELECT *, degrees(atan2(-easting, northing - rho0) / n) AS east,
               (c - (easting ** 2 + (rho0 - northing) ** 2) * n * n / (a * a)) / n AS area
        FROM (SELECT easting, northing FROM vertices UNION SELECT easting, northing FROM survey_points), albers
    )
    WHERE abs(east) <= 180 AND abs(area) <= 1.9955310874809387
),
rings AS (
    SELECT level, x, y, list({'lon': lon, 'lat': lat} ORDER BY vertex) AS ring, count(lon) = 7 AS is_whole,
           min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat,
           if(is_whole, 'POLYGON((' || replace(string_agg(printf('%.6f %.6f', lon, lat), ',' ORDER BY vertex),
                                               '-0.000000', '0.000000') || '))', NULL) AS wkt
    FROM vertices LEFT JOIN unprojected USING (easting, northing) GROUP BY level, x, y
),
map_cells AS (SELECT *, x || '' || y AS hex_pid FROM growth JOIN rings USING (level, x, y)),
features AS (
    SELECT level, x, y, decimals::INT AS decimals,
           array_to_string([printf('[%.' || decimals || 'f,%.' || decimals || 'f]', p.lon, p.lat) FOR p IN ring], ',')
               .regexp_replace('\.?0+([,\]])', '\1', 'g').regexp_replace('-0([,\]])', '0\1', 'g') AS points,
           if(is_whole, '{"type":"Polygon","coordinates":[[' || points || ']]}', NULL) AS geometry,
           printf('{"type":"Feature","geometry":%s,"properties":{"id":"%s","percent":"%d","difference":"%d"}}',
                  coalesce(geometry, 'null'), hex_pid, percent, difference) AS feature
    FROM map_cells, range(2, 6) AS precisions(decimals)
),

-- The cells in viewports, logged requests and map tiles: those with no edge that has the whole box outside it.
tiles AS (
    SELECT DISTINCT zoom, level, decimals, tile_x::INT AS tile_x, tile_y::INT AS tile_y,
           360 * tile_x / 2 ** zoom - 180 AS west, 360 * (tile_x + 1) / 2 ** zoom - 180 AS east,
           degrees(atan(sinh(pi() * (1 - 2 * (tile_y + 1) / 2 ** zoom)))) AS south,
           degrees(atan(sinh(pi() * (1 - 2 * tile_y / 2 ** zoom)))) AS north
    FROM (
        SELECT zooms.*, [floor((lon + 180) / 360 * 2 ** zoom)::BIGINT FOR lon IN [min_lon, max_lon]] AS xs,
               [floor((1 - ln(tan(radians(45 + lat / 2))) / pi()) / 2 * 2 ** zoom)::BIGINT
                FOR lat IN [max_lat, min_lat]] AS ys
        FROM map_cells JOIN zooms USING (level)
    ), range(xs[1] - 1, xs[2] + 2) AS across(tile_x), range(ys[1] - 1, ys[2] + 2) AS down(tile_y)
    WHERE least(tile_x, tile_y) >= 0 AND greatest(tile_x, tile_y) < 2 ** zoom
),
shown AS (
    SELECT * EXCLUDE (ring, wkt)
    FROM (FROM valid_views UNION ALL BY NAME FROM logged_views UNION ALL BY NAME FROM tiles)
    JOIN map_cells USING (level)
    WHERE is_whole AND min_lon <= east AND max_lon >= west AND min_lat <= north AND max_lat >= south
      AND NOT list_bool_or([
          least((ring[k + 1].lon - ring[k].lon) * (south - ring[k].lat),
                (ring[k + 1].lon - ring[k].lon) * (north - ring[k].lat))
          > greatest((ring[k + 1].lat - ring[k].lat) * (west - ring[k].lon),
                     (ring[k + 1].lat - ring[k].lat) * (east - ring[k].lon))
          FOR k IN range(1, 7)])
),

-- Re-issued addresses.
versions AS (
    SELECT gid, gnaf_pid, date_created, date_retired, easting, northing,
           trim(regexp_replace(upper(replace(address, 'ß', 'SS')), ' +', ' ', 'g'), ' ') AS text
    FROM (FROM first_dated UNION ALL BY NAME SELECT DISTINCT * FROM address_history)
    JOIN projected USING (longitude, latitude)
    WHERE text <> ''
),
predecessors AS (
    SELECT gid, gnaf_pid, retired_pid, earlier_date,
           -- DuckDB counts edits in bytes, so every letter of a pair is first replaced by a single byte.
           levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN new_letters], ''),
                       array_to_string([chr(list_position(letters, c)) FOR c IN old_letters], ''))::INT AS edits
    FROM (
        SELECT new.gid, new.gnaf_pid, old.gnaf_pid AS retired_pid, old.date_created AS earlier_date,
               string_split(new.text, '') AS new_letters, string_split(old.text, '') AS old_letters,
               list_distinct(new_letters || old_letters) AS letters
        FROM versions AS new
        JOIN versions AS old ON old.easting BETWEEN new.easting - 20 AND new.easting + 20
        WHERE old.gid IS NULL AND old.gnaf_pid <> new.gnaf_pid AND new.date_created - old.date_created > 0
          AND new.date_created - old.date_retired BETWEEN 0 AND 31
          AND (new.easting - old.easting) ** 2 + (new.northing - old.northing) ** 2 <= 400
    )
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY gid, gnaf_pid ORDER BY edits, retired_pid) = 1
),
ancestors AS (
    SELECT gid, retired_pid AS origin_pid, earlier_date AS origin_date, 1 AS versions
    FROM predecessors WHERE gid IS NOT NULL
    UNION ALL
    SELECT ancestors.gid, retired_pid, earlier_date, versions + 1
    FROM ancestors JOIN predecessors ON predecessors.gid IS NULL AND gnaf_pid = origin_pid
),
lineage AS (SELECT * FROM ancestors QUALIFY versions = max(versions) OVER (PARTITION BY gid))
