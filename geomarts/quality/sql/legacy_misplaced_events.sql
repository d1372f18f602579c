-- The records that the earlier distance formula put in another city.
-- uses: stage_records, nearest_city, legacy_nearest_city
SELECT event_id, date, city, dist, legacy_city, legacy_dist
FROM stage_records JOIN nearest_city USING (event_id) LEFT JOIN legacy_nearest_city USING (event_id)
WHERE city IS DISTINCT FROM legacy_city
