-- The events that came under several ids, with the copy that is kept.
-- uses: city_events, nearest_city
SELECT kept.event_id, kept.city, count(DISTINCT n.city) > 1 AS city_in_doubt, count(*) AS row_count,
    min(e.date) AS first_date, max(e.date) AS last_date
FROM geo_events e
JOIN nearest_city n USING (event_id)
JOIN city_events kept
    ON kept.event IS NOT DISTINCT FROM e.event AND (kept.event IS NULL) = (e.event IS NULL)
GROUP BY kept.event_id, kept.city
HAVING count(DISTINCT e.event_id) > 1
