-- Per city, the pairs that survive each suggestion rule.
-- uses: zone_sizes, channel_pairs
SELECT zone_id, city_users AS users, count(user_left) AS channel_pairs,
    count(*) FILTER (NOT contacted) AS uncontacted_pairs,
    count(*) FILTER (NOT contacted AND km <= 1) AS suggestions
FROM zone_sizes LEFT JOIN channel_pairs USING (zone_id)
GROUP BY ALL
