-- The region mart over both deliveries.
-- uses: delivered_events
FROM {dm_region WITH delivered_events AS geo_events}
