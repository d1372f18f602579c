-- Steps of over 100 km at over 1000 km/h.
-- uses: stage_records
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY actor ORDER BY ts, event_id) AS step
    FROM stage_records
    WHERE located AND actor IS NOT NULL AND ts IS NOT NULL
)
SELECT b.event_id, a.event_id AS previous_event_id, a.actor AS user_id,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) AS km,
    (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS seconds
FROM seen a JOIN seen b ON a.actor = b.actor AND a.step + 1 = b.step
WHERE km > 100 AND (seconds = 0 OR km / (seconds / 3600) > 1000)
