-- Each user's uninterrupted visits to a city.
-- uses: user_activity
WITH changes AS (
    SELECT *, city IS DISTINCT FROM lag(city) OVER (PARTITION BY user_id ORDER BY ts, event_id)
        AS arrives
    FROM user_activity
), numbered AS (
    SELECT *, count(*) FILTER (arrives) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS stay_no
    FROM changes
)
SELECT user_id, stay_no, city, min(ts) AS first_ts, max(ts) AS last_ts,
    lead(min(ts)) OVER (PARTITION BY user_id ORDER BY stay_no) AS next_ts, count(*) AS events
FROM numbered
GROUP BY user_id, stay_no, city
