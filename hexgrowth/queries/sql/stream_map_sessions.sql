WITH pauses AS (
    SELECT *, epoch_us(requested_at)
              - lag(epoch_us(requested_at)) OVER (PARTITION BY visitor_id ORDER BY requested_at, log_id) AS pause
    FROM punctual_views
    WHERE visitor_id IS NOT NULL
)
SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       first(zoom ORDER BY requested_at, log_id) AS first_zoom, last(zoom ORDER BY requested_at, log_id) AS last_zoom,
       count(DISTINCT level)::INT AS levels_seen
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY visitor_id ORDER BY requested_at, log_id) AS session
    FROM pauses
)
GROUP BY visitor_id, session
