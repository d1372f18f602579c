-- The length of the shortest chain of friends, up to four, between each suggested pair.
-- uses: dm_rec_sys, friendships
WITH RECURSIVE walks AS (
    SELECT user_left, user_left AS user_right, 0 AS length FROM dm_rec_sys
    UNION
    SELECT user_left, friend_id, length + 1
    FROM walks JOIN friendships ON user_id = user_right
    WHERE length < 4
)
SELECT user_left, user_right, zone_id, min(length) AS hops
FROM dm_rec_sys LEFT JOIN walks USING (user_left, user_right)
GROUP BY ALL
