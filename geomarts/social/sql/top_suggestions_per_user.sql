-- The five friend suggestions that each user is shown.
-- uses: channel_pairs
WITH candidates AS (
    SELECT unnest([user_left, user_right]) AS user_id,
        unnest([user_right, user_left]) AS candidate_id, shared_channels, km
    FROM channel_pairs
    WHERE NOT contacted AND km <= 1
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY shared_channels DESC, km, candidate_id
    )::INT AS rank,
    candidate_id, shared_channels, km
FROM candidates
QUALIFY rank <= 5
