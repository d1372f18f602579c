-- The best copy of each distinct event, with its city and its columns as they are read.
-- uses: stage_records, nearest_city
SELECT *
FROM stage_records JOIN nearest_city USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event IS NULL, event ORDER BY dist NULLS LAST, event_id) = 1
