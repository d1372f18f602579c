-- The nearest city of each located record by the earlier distance formula, where that gives one.
-- uses: stage_records
WITH measured AS (
    SELECT event_id, g.id, g.city,
        pow(sin((g.lat - e.lat) * (pi() / 360)), 2)
            + cos(e.lat) * cos(g.lat) * pow(sin((g.lng - e.lon) * (pi() / 360)), 2) AS h
    FROM stage_records e
    JOIN geo_t g ON e.located AND g.lat BETWEEN -90 AND 90 AND g.lng BETWEEN -180 AND 180
)
SELECT event_id, city AS legacy_city, 2 * 6371 * asin(sqrt(h)) AS legacy_dist
FROM measured
WHERE h BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY h, id) = 1
