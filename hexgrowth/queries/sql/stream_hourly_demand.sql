SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, x, y, count(*) AS requests,
       count(DISTINCT visitor_id) AS visitors, max(zoom) AS max_zoom
FROM punctual_views
JOIN level_cells ON longitude = (west + east) / 2 AND latitude = (south + north) / 2 AND level_cells.level = 5
GROUP BY ALL
