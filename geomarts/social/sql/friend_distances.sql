-- Pairs of friends by the distance between their last positions.
-- uses: contact_pairs, last_position
WITH banded AS (
    SELECT min(band) AS up_to_km
    FROM contact_pairs
    JOIN last_position a ON a.user_id = user_left
    JOIN last_position b ON b.user_id = user_right,
        unnest([1, 2, 5, 10, 25, 100, 1000, 21000]) bands(band)
    WHERE mutual AND 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) <= band
    GROUP BY user_left, user_right
)
SELECT up_to_km, count(*) AS friend_pairs FROM banded GROUP BY up_to_km
