-- Density clusters of last positions.
-- uses: last_position
WITH RECURSIVE near AS (
    SELECT a.user_id, b.user_id AS neighbour
    FROM last_position a, last_position b
    WHERE 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) <= 1
), core AS (
    SELECT user_id FROM near GROUP BY user_id HAVING count(*) > 4
), reach AS (
    SELECT user_id, user_id AS origin FROM core
    UNION
    SELECT neighbour, origin FROM reach JOIN core USING (user_id) JOIN near USING (user_id)
)
SELECT user_id,
    CASE
        WHEN user_id IN (FROM core) THEN 'core'
        WHEN hotspot_id IS NULL THEN 'noise'
        ELSE 'border'
    END AS role,
    hotspot_id
FROM last_position
LEFT JOIN (SELECT user_id, min(origin) AS hotspot_id FROM reach GROUP BY user_id) USING (user_id)
