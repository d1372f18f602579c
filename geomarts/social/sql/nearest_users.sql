-- The five users nearest to each user.
-- uses: last_position
WITH distances AS (
    SELECT a.user_id, b.user_id AS neighbour_id, 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) AS km
    FROM last_position a JOIN last_position b ON a.user_id <> b.user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY km, neighbour_id)::INT AS rank,
    neighbour_id, km
FROM distances
QUALIFY rank <= 5
