-- Events and users per city, local weekday and local hour.
-- uses: user_activity
SELECT *, events / sum(events) OVER (PARTITION BY city) AS share
FROM (
    SELECT city, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour,
        count(*) AS events, count(DISTINCT user_id) AS users
    FROM user_activity
    WHERE local_time IS NOT NULL
    GROUP BY ALL
)
