-- City and local time of each user's latest activity.
-- uses: user_activity
SELECT user_id, city AS act_city, local_time
FROM user_activity
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
