-- Messages from city to city.
-- uses: stage_records, user_activity
WITH placed AS (
    SELECT m.user_id, m.city AS from_city, r.city AS to_city
    FROM user_activity m
    JOIN stage_records e ON e.event_id = m.event_id AND e.event.message_from <> e.event.message_to
    JOIN user_activity r ON r.user_id = e.event.message_to AND r.ts <= m.ts
    QUALIFY row_number() OVER (PARTITION BY m.event_id ORDER BY r.ts DESC, r.event_id DESC) = 1
)
SELECT from_city, to_city, count(*) AS messages, count(DISTINCT user_id) AS senders
FROM placed
GROUP BY ALL
