-- The suggestions before or after the next delivery, and what becomes of each.
-- uses: delivered_events, dm_rec_sys
WITH later AS (FROM {dm_rec_sys WITH delivered_events AS geo_events})
SELECT later.*, if(earlier.zone_id IS NULL, 'added', 'kept') AS change
FROM later LEFT JOIN dm_rec_sys earlier USING (user_left, user_right)
UNION ALL
SELECT *, 'withdrawn' FROM dm_rec_sys ANTI JOIN later USING (user_left, user_right)
