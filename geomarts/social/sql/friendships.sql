-- Each user's friends, and how many they have.
-- uses: contact_pairs
SELECT *, count(*) OVER (PARTITION BY user_id) AS friends
FROM (
    SELECT user_left AS user_id, user_right AS friend_id FROM contact_pairs WHERE mutual
    UNION ALL SELECT user_right, user_left FROM contact_pairs WHERE mutual
)
