-- Who has subscribed to which channel, and since when.
SELECT event.user AS user_id, event.subscription_channel AS channel_id, min(date) AS first_date
FROM geo_events
WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
GROUP BY ALL
