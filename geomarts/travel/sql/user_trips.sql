-- Each absence of a user from their home city.
-- uses: user_activity, home_city
WITH marked AS (
    SELECT *, count(*) FILTER (city = h.home_city) OVER timeline AS rows_at_home,
        lead(ts) OVER timeline AS next_ts
    FROM user_activity JOIN home_city h USING (user_id)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, event_id)
), away AS (
    SELECT *, lag(city) OVER (PARTITION BY user_id, rows_at_home ORDER BY ts, event_id) AS origin
    FROM marked
    WHERE city <> home_city
)
SELECT user_id, home_city, first(event_id ORDER BY ts, event_id) AS first_event_id,
    first(city ORDER BY ts, event_id) AS first_city, min(ts) AS first_ts,
    last(next_ts ORDER BY ts, event_id) AS back_ts,
    count(*) FILTER (city IS DISTINCT FROM origin) AS stops
FROM away
GROUP BY user_id, home_city, rows_at_home
