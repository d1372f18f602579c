-- For each channel, the five with the most similar audience.
-- uses: user_channels
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM user_channels
), pairs AS (
    SELECT a.channel_id, b.channel_id AS other_channel_id, count(*) AS common_users,
        count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.channel_id <> b.channel_id
    GROUP BY ALL
)
SELECT channel_id,
    row_number() OVER (
        PARTITION BY channel_id ORDER BY jaccard DESC, other_channel_id
    )::INT AS rank,
    other_channel_id, common_users, jaccard
FROM pairs
WHERE common_users >= 2
QUALIFY rank <= 5
