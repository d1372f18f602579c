-- The number of users in each current city.
-- uses: current_city
SELECT act_city AS zone_id, count(*) AS city_users FROM current_city GROUP BY act_city
