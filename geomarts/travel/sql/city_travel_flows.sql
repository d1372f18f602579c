-- Monthly moves between cities.
-- uses: city_stays
SELECT date_trunc('month', b.first_ts)::DATE AS month, a.city AS from_city, b.city AS to_city,
    count(*) AS moves, count(DISTINCT a.user_id) AS users
FROM city_stays a JOIN city_stays b ON a.user_id = b.user_id AND a.stay_no + 1 = b.stay_no
GROUP BY ALL
