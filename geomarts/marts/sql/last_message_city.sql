-- Where each user sent their last located message.
-- uses: city_events
SELECT actor AS user_id, city AS act_city, sent_ts AS message_ts
FROM city_events
WHERE event.message_from IS NOT NULL AND city IS NOT NULL AND sent_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY sent_ts DESC, event_id DESC) = 1
