-- The pairs of users who have messaged.
SELECT least(event.message_from, event.message_to) AS user_left,
    greatest(event.message_from, event.message_to) AS user_right,
    count(*) FILTER (event.message_from < event.message_to) AS left_to_right,
    count(*) FILTER (event.message_from > event.message_to) AS right_to_left,
    left_to_right > 0 AND right_to_left > 0 AS mutual
FROM (SELECT DISTINCT event FROM geo_events WHERE event.message_from <> event.message_to)
GROUP BY user_left, user_right
