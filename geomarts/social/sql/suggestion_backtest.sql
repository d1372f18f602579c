-- Per city, the suggested pairs, the pairs that first message in the next delivery, and both.
-- uses: zone_sizes, dm_rec_sys, contact_pairs, current_city
WITH begun AS (
    SELECT user_left, user_right, a.act_city AS zone_id, true AS is_new
    FROM {contact_pairs WITH geo_events_delta AS geo_events} later
    ANTI JOIN contact_pairs USING (user_left, user_right)
    JOIN current_city a ON a.user_id = user_left
    JOIN current_city b ON b.user_id = user_right AND a.act_city = b.act_city
), pairs AS (
    FROM (SELECT *, true AS is_suggested FROM dm_rec_sys)
    FULL JOIN begun USING (user_left, user_right, zone_id)
)
SELECT zone_id, count(is_suggested) AS suggestions, count(is_new) AS new_contacts,
    count(*) FILTER (is_suggested AND is_new) AS hits,
    hits / nullif(suggestions, 0) AS hit_rate, hits / nullif(new_contacts, 0) AS recall
FROM zone_sizes LEFT JOIN pairs USING (zone_id)
GROUP BY zone_id
