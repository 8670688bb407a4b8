SELECT request_id, viewports.zoom, levels.level, width_m,
       (1 + len([place FOR place IN range(1, 20) IF 1.40625 / 2 ** viewports.zoom < 0.1 ** place]))::INT AS decimals
FROM viewports
SEMI JOIN valid_views USING (request_id)
JOIN levels ON levels.level = least(9, greatest(0, 13 - viewports.zoom))
