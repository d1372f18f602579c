-- Week-on-week growth and registered users so far, per city.
-- uses: dm_region
WITH weeks AS (
    SELECT DISTINCT region_id, week, week_message + week_reaction + week_subscription AS amount,
        week_user
    FROM dm_region
), calendar AS (
    SELECT region_id,
        unnest(generate_series(min(week), (SELECT max(week) FROM weeks), INTERVAL 7 DAY))::DATE
            AS week
    FROM weeks
    GROUP BY region_id
)
SELECT region_id, week, coalesce(amount, 0) AS events,
    coalesce(amount, 0) / nullif(lag(amount) OVER so_far, 0) - 1 AS growth,
    (sum(week_user) OVER so_far)::BIGINT AS total_users
FROM calendar LEFT JOIN weeks USING (region_id, week)
WINDOW so_far AS (PARTITION BY region_id ORDER BY week)
