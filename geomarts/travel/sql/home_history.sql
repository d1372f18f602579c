-- The streaks of at least 27 active days in one city.
-- uses: user_activity
WITH active AS (
    SELECT *, day - row_number() OVER (PARTITION BY user_id, city ORDER BY day)::INT AS streak
    FROM (SELECT DISTINCT user_id, city, ts::DATE AS day FROM user_activity)
), streaks AS (
    SELECT user_id, city, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
    FROM active
    GROUP BY user_id, city, streak
    HAVING count(*) >= 27
)
SELECT *, lag(city) OVER homes AS previous_city, lead(city) OVER homes IS NULL AS is_current
FROM streaks
WINDOW homes AS (PARTITION BY user_id ORDER BY end_date, days, city)
