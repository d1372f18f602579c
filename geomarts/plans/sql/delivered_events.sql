-- The stage layer together with the new records of the next delivery.
FROM geo_events
UNION ALL
FROM geo_events_delta ANTI JOIN geo_events USING (event_id)
