-- All pairs of users with four or more channels and a Jaccard similarity of at least a half.
-- uses: user_channels
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM user_channels QUALIFY size >= 4
)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM members a JOIN members b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
GROUP BY ALL
HAVING jaccard >= 0.5
