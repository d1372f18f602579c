-- The ten most subscribed channels in each city.
-- uses: user_channels, current_city
WITH shares AS (
    SELECT DISTINCT act_city AS city, channel_id,
        count(*) OVER (PARTITION BY act_city, channel_id) AS subscribers,
        count(DISTINCT user_id) OVER (PARTITION BY act_city) AS city_users,
        count(*) OVER (PARTITION BY channel_id) / count(DISTINCT user_id) OVER () AS usual_share
    FROM user_channels JOIN current_city USING (user_id)
)
SELECT city,
    row_number() OVER (PARTITION BY city ORDER BY subscribers DESC, channel_id)::INT AS rank,
    channel_id, subscribers, subscribers / city_users / usual_share AS lift
FROM shares
QUALIFY rank <= 10
