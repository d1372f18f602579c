-- Each city's audience, activity and suggestions, from the three marts.
-- uses: dm_user, dm_region, dm_rec_sys
WITH months AS (SELECT DISTINCT region_id, COLUMNS('^month') FROM dm_region)
SELECT city,
    (SELECT count(*) FROM dm_user WHERE act_city = city) AS users,
    (SELECT count(*) FROM dm_user WHERE home_city = city) AS residents,
    (SELECT count(*) FROM dm_user WHERE list_contains(travel_array, city) AND home_city <> city)
        AS visitors,
    (SELECT coalesce(sum(month_message), 0)::BIGINT FROM months WHERE region_id = city) AS messages,
    (SELECT coalesce(sum(month_reaction), 0)::BIGINT FROM months WHERE region_id = city) AS reactions,
    (SELECT coalesce(sum(month_subscription), 0)::BIGINT FROM months WHERE region_id = city)
        AS subscriptions,
    (SELECT coalesce(sum(month_user), 0)::BIGINT FROM months WHERE region_id = city) AS registrations,
    (SELECT count(*) FROM dm_rec_sys WHERE zone_id = city) AS suggestions,
    (SELECT count(DISTINCT user_id)
     FROM (SELECT zone_id, unnest([user_left, user_right]) AS user_id FROM dm_rec_sys)
     WHERE zone_id = city) AS suggested_users
FROM (SELECT region_id AS city FROM dm_region UNION SELECT unnest(travel_array) FROM dm_user)
