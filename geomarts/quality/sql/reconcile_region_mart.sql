-- What becomes of each stage row in the region mart.
-- uses: city_events, last_message_city
WITH copies AS (
    SELECT event_id, date, row_number() OVER (PARTITION BY event_id) AS copy_no FROM geo_events
)
SELECT date_trunc('month', c.date)::DATE AS month,
    CASE
        WHEN copy_no > 1 THEN 'repeated'
        WHEN e.event_id IS NULL THEN 'same_event'
        WHEN actor IS NULL THEN 'no_actor'
        WHEN user_id IS NULL THEN 'no_message_city'
        WHEN event_type IS NULL THEN 'null_type'
        WHEN event_type NOT IN ('message', 'reaction', 'subscription') THEN 'other_type'
        WHEN city IS NULL THEN 'counted_by_fallback'
        ELSE 'counted'
    END AS outcome,
    count(*) AS row_count
FROM copies c
LEFT JOIN city_events e ON e.event_id = c.event_id
LEFT JOIN last_message_city ON user_id = actor
GROUP BY ALL
