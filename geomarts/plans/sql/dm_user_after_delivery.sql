-- The user mart over both deliveries, and how each user has changed.
-- uses: delivered_events, dm_user
SELECT later.*,
    CASE
        WHEN earlier.user_id IS NULL THEN 'new'
        WHEN earlier IS DISTINCT FROM later THEN 'changed'
        ELSE 'same'
    END AS change
FROM {dm_user WITH delivered_events AS geo_events} later
LEFT JOIN dm_user earlier ON earlier.user_id = later.user_id
