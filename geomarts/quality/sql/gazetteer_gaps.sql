-- The localities within 25 km of records that have no city so near.
-- uses: stage_records, nearest_city, nearest_locality
SELECT locality_id, locality, count(*) AS events, count(DISTINCT actor) AS users,
    avg(c.dist) AS mean_km_to_city, avg(l.dist) AS mean_km_to_locality
FROM stage_records JOIN nearest_city c USING (event_id) JOIN nearest_locality l USING (event_id)
WHERE coalesce(c.dist > 25, true) AND l.dist <= 25
GROUP BY ALL
