-- Suggestions and users served per city and distance limit.
-- uses: zone_sizes, channel_pairs
WITH ends AS (
    SELECT zone_id, km, unnest([user_left, user_right]) AS user_id
    FROM channel_pairs
    WHERE NOT contacted
)
SELECT z.zone_id, radius_m, count(user_id) // 2 AS suggestions, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) / max(city_users) AS coverage
FROM (SELECT *, unnest([250, 500, 1000, 2000]) AS radius_m FROM zone_sizes) z
LEFT JOIN ends e ON e.zone_id = z.zone_id AND km <= radius_m / 1000
GROUP BY ALL
