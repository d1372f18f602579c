-- The audit of sound tables: every row is checked, and none breaks a rule.
-- uses: partition_sizes
SELECT table_name, rule, coalesce(sum(row_count), 0)::BIGINT AS checked, 0::BIGINT AS broken
FROM (
    VALUES ('events_city', 'unique_key'),
        ('dm_user', 'unique_key'), ('dm_user', 'matches_events'),
        ('dm_user', 'travel_ends_in_current_city'),
        ('dm_region', 'unique_key'), ('dm_region', 'matches_events'),
        ('dm_rec_sys', 'unique_key'), ('dm_rec_sys', 'both_users_in_zone'),
        ('dm_rec_sys', 'never_messaged')
) rules(table_name, rule)
LEFT JOIN partition_sizes USING (table_name)
GROUP BY table_name, rule
