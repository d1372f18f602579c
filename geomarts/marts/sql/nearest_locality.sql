-- The nearest suburb or village of every stage record.
SELECT event_id, city_id AS locality_id, city AS locality, dist
FROM {nearest_city WITH geo_localities AS geo_t}
