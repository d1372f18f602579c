-- The nearest city of every stage record.
-- uses: stage_records
SELECT e.event_id, g.id AS city_id, g.city, g.timezone, 2 * 6371 * asin(sqrt(
        pow(sin(radians(g.lat - e.lat) / 2), 2)
        + cos(radians(e.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lng - e.lon) / 2), 2)
    )) AS dist
FROM stage_records e
LEFT JOIN geo_t g ON e.located AND g.lat BETWEEN -90 AND 90 AND g.lng BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY dist, g.id) = 1
