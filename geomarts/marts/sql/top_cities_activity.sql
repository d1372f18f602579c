-- The ten cities with the most events of each type.
-- uses: dm_region
WITH months AS (
    SELECT DISTINCT month, region_id, month_message AS message, month_reaction AS reaction,
        month_subscription AS subscription, message + reaction + subscription AS total
    FROM dm_region
), totals AS (
    SELECT metric, region_id, sum(amount)::BIGINT AS events
    FROM months UNPIVOT (amount FOR metric IN (message, reaction, subscription, total))
    GROUP BY ALL
)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY events DESC, region_id)::INT AS rank,
    region_id, events
FROM totals
WHERE events > 0
QUALIFY rank <= 10
