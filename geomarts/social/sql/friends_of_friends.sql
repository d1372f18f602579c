-- Strangers with at least two common friends.
-- uses: friendships, contact_pairs
FROM (
    SELECT a.friend_id AS user_left, b.friend_id AS user_right, count(*) AS common_friends,
        sum(1 / ln(a.friends)) AS score
    FROM friendships a JOIN friendships b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
    GROUP BY ALL
    HAVING count(*) >= 2
) ANTI JOIN contact_pairs USING (user_left, user_right)
