-- The cities that each user has been to, in order.
-- uses: city_stays
SELECT user_id, count(*) AS travel_count, list(city ORDER BY stay_no) AS travel_array
FROM city_stays
GROUP BY user_id
