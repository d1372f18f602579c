-- The stage records that break a rule.
-- uses: stage_records
SELECT event_id, date, list_sort(list_distinct([
    if(coalesce(lat, lon) IS NOT NULL AND NOT located, 'bad_position', NULL),
    if(ts IS NULL, 'bad_time', NULL),
    if(event_type IN ('message', 'reaction', 'subscription'), NULL, 'bad_type'),
    if(actor IS NULL, 'no_actor', NULL),
    if(event_type = 'subscription' AND event.subscription_channel IS NULL, 'no_channel', NULL)
])) AS problems
FROM stage_records
WHERE len(problems) > 0
