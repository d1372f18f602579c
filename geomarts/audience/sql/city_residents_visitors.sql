-- Each city's weekly users, by where they live.
-- uses: user_activity, home_city
SELECT city, date_trunc('week', ts)::DATE AS week,
    count(DISTINCT user_id) FILTER (h.home_city = city) AS residents,
    count(DISTINCT user_id) FILTER (h.home_city <> city) AS visitors,
    count(DISTINCT user_id) FILTER (h.home_city IS NULL) AS no_home
FROM user_activity LEFT JOIN home_city h USING (user_id)
GROUP BY ALL
