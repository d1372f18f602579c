-- The ten cities with the most registrations, per month and overall.
-- uses: dm_region
WITH totals AS (
    SELECT coalesce(strftime(month, '%Y-%m'), 'all') AS period, region_id,
        sum(month_user)::BIGINT AS registrations
    FROM (SELECT DISTINCT month, region_id, month_user FROM dm_region)
    GROUP BY GROUPING SETS ((month, region_id), (region_id))
)
SELECT period,
    row_number() OVER (PARTITION BY period ORDER BY registrations DESC, region_id)::INT AS rank,
    region_id, registrations
FROM totals
WHERE registrations > 0
QUALIFY rank <= 10
