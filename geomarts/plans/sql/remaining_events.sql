-- The stage layer without the events that name a closed account.
FROM geo_events
WHERE NOT EXISTS (
    FROM closed_accounts
    WHERE user_id IN (event.message_from, event.message_to, event.reaction_from, event.user)
)
