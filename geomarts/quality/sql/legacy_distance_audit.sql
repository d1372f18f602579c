-- The city by the earlier distance formula, against the true one.
-- uses: stage_records, nearest_city, legacy_nearest_city
SELECT city, legacy_city, count(*) AS events, avg(dist) AS mean_dist,
    avg(legacy_dist) AS mean_legacy_dist
FROM stage_records JOIN nearest_city USING (event_id) LEFT JOIN legacy_nearest_city USING (event_id)
WHERE located
GROUP BY ALL
