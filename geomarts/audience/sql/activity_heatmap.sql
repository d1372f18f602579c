-- Events and users per map cell at three zoom levels.
-- uses: stage_records
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
    floor(if(lon = 180, -180, lon) * cells_per_degree)::INT AS cell_x,
    count(*) AS events, count(DISTINCT actor) AS users
FROM stage_records, (VALUES (1), (8), (64)) zooms(cells_per_degree)
WHERE located
GROUP BY ALL
