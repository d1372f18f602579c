-- Who was in which city when.
-- uses: city_events
SELECT event_id, actor AS user_id, ts, city, timezone,
    timezone(zones.name, timezone('UTC', ts)) AS local_time
FROM city_events LEFT JOIN pg_timezone_names() zones ON zones.name = timezone
WHERE actor IS NOT NULL AND ts IS NOT NULL AND city IS NOT NULL AND timezone IS NOT NULL
