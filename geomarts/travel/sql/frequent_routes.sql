-- Three-city itineraries of at least two users.
-- uses: city_stays
SELECT a.city AS first_city, b.city AS second_city, c.city AS third_city,
    count(DISTINCT a.user_id) AS users, count(*) AS occurrences
FROM city_stays a
JOIN city_stays b ON a.user_id = b.user_id AND a.stay_no + 1 = b.stay_no
JOIN city_stays c ON a.user_id = c.user_id AND a.stay_no + 2 = c.stay_no
GROUP BY ALL
HAVING users >= 2
