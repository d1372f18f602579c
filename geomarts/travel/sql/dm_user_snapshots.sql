-- The user mart as it stood on each Monday.
-- uses: city_stays, home_history
WITH mondays AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(date)) + INTERVAL 7 DAY,
        date_trunc('week', max(date)) + INTERVAL 7 DAY,
        INTERVAL 7 DAY
    ))::DATE AS snapshot_date
    FROM geo_events
), places AS (
    SELECT snapshot_date, user_id, arg_max(city, stay_no) AS act_city, count(*) AS travel_count
    FROM mondays JOIN city_stays ON first_ts < snapshot_date
    GROUP BY ALL
), homes AS (
    SELECT snapshot_date, user_id, city AS home_city
    FROM mondays JOIN home_history ON start_date + 27 <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, user_id
        ORDER BY least(end_date, snapshot_date - 1) DESC, start_date, city DESC
    ) = 1
)
SELECT snapshot_date, user_id, act_city, home_city, travel_count
FROM places LEFT JOIN homes USING (snapshot_date, user_id)
