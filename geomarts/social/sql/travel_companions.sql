-- Friends who made the same move on the same day.
-- uses: contact_pairs, city_stays
WITH moves AS (
    SELECT DISTINCT user_id, first_ts::DATE AS day, city,
        lag(city) OVER (PARTITION BY user_id ORDER BY stay_no) AS from_city
    FROM city_stays
)
SELECT user_left, user_right, count(*) AS journeys, max(day) AS last_date
FROM moves a
JOIN moves b USING (day, from_city, city)
JOIN contact_pairs ON mutual AND a.user_id = user_left AND b.user_id = user_right
GROUP BY ALL
