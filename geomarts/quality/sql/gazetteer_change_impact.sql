-- The records whose city or time zone differs in the next gazetteer snapshot.
-- uses: stage_records, nearest_city, nearest_next_city
SELECT o.city AS old_city, n.city AS new_city, count(*) AS events, count(DISTINCT actor) AS users,
    count(*) FILTER (o.timezone IS DISTINCT FROM n.timezone) AS timezone_changes
FROM stage_records JOIN nearest_city o USING (event_id) JOIN nearest_next_city n USING (event_id)
WHERE o.city IS DISTINCT FROM n.city OR o.timezone IS DISTINCT FROM n.timezone
GROUP BY ALL
