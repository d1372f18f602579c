-- The rows in each partition of the four stored tables.
-- uses: events_city, dm_user, dm_region, dm_rec_sys
SELECT table_name, partition_value, count(*) AS row_count
FROM (
    SELECT 'events_city' AS table_name, date::VARCHAR AS partition_value FROM events_city
    UNION ALL SELECT 'dm_user', '' FROM dm_user
    UNION ALL SELECT 'dm_region', region_id FROM dm_region
    UNION ALL SELECT 'dm_rec_sys', zone_id FROM dm_rec_sys
)
GROUP BY ALL
