-- When and in which city each user registered.
-- uses: city_events, last_message_city
SELECT user_id, event_id, date AS reg_date, coalesce(e.city, act_city) AS city,
    e.city IS NULL AS by_fallback
FROM city_events e JOIN last_message_city ON user_id = actor
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY date, event_id) = 1
