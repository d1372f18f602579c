-- Every row of the four stored tables as text, with its partition and key.
-- uses: events_city, dm_user, dm_region, dm_rec_sys
SELECT 'events_city' AS table_name, date::VARCHAR AS partition_value, event_id::VARCHAR AS key,
    events_city::VARCHAR AS content
FROM events_city
UNION ALL SELECT 'dm_user', '', user_id::VARCHAR, dm_user::VARCHAR FROM dm_user
UNION ALL SELECT 'dm_region', region_id, [month, week]::VARCHAR, dm_region::VARCHAR FROM dm_region
UNION ALL
SELECT 'dm_rec_sys', zone_id, [user_left, user_right]::VARCHAR, dm_rec_sys::VARCHAR FROM dm_rec_sys
