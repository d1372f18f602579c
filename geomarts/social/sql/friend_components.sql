-- The islands of the friendship graph.
-- uses: friendships
WITH RECURSIVE reach AS (
    SELECT user_id, user_id AS origin FROM friendships
    UNION
    SELECT friend_id, origin FROM reach JOIN friendships USING (user_id) WHERE origin < friend_id
)
SELECT user_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY user_id
