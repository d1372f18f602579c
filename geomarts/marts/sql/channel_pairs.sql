-- All pairs who share a city and a channel, with what the other suggestion rules ask about.
-- uses: current_city, user_channels, contact_pairs, last_position
WITH members AS (
    FROM current_city JOIN user_channels USING (user_id)
), pairs AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, a.act_city AS zone_id, a.local_time,
        count(*) AS shared_channels
    FROM members a JOIN members b USING (act_city, channel_id)
    WHERE a.user_id < b.user_id
    GROUP BY ALL
)
SELECT p.*, c.mutual IS NOT NULL AS contacted, 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) AS km
FROM pairs p
LEFT JOIN contact_pairs c USING (user_left, user_right)
LEFT JOIN last_position a ON a.user_id = p.user_left
LEFT JOIN last_position b ON b.user_id = p.user_right
