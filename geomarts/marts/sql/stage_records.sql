-- The stage layer with each event_id once, and its columns as they are read.
SELECT
    *,
    coalesce(event.message_from, event.reaction_from, event.user) AS actor,
    CASE WHEN regexp_full_match(coalesce(event.datetime, event.message_ts), time_pattern)
        THEN try_cast(coalesce(event.datetime, event.message_ts) AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(event.message_ts, time_pattern)
        THEN try_cast(event.message_ts AS TIMESTAMP) END AS sent_ts,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located
FROM (
    SELECT DISTINCT *, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_pattern
    FROM geo_events
)
