-- Every event of both deliveries once, with its nearest city.
-- uses: delivered_events
FROM {events_city WITH delivered_events AS geo_events}
