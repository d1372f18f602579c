-- For events without a city, that of the same user's last located event in the 24 hours before.
-- uses: city_events
SELECT e.event_id, e.actor AS user_id, s.event_id AS source_event_id, s.city
FROM city_events e
LEFT JOIN city_events s
    ON s.actor = e.actor AND s.city IS NOT NULL AND s.ts BETWEEN e.ts - INTERVAL 24 HOUR AND e.ts
WHERE e.city IS NULL AND e.actor IS NOT NULL AND e.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY s.ts DESC, s.event_id DESC) = 1
