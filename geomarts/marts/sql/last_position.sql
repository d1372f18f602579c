-- Where each user's latest event happened.
-- uses: city_events
SELECT actor AS user_id, event_id, ts, lat, lon, city
FROM city_events
WHERE actor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
    AND located
