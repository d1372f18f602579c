-- How often, for how long and where users with a home city travel.
-- uses: user_activity, city_stays, home_city
WITH stays AS (
    SELECT *, city <> h.home_city AS away,
        coalesce(lag(city) OVER (PARTITION BY user_id ORDER BY stay_no), h.home_city) AS origin,
        count(*) OVER (PARTITION BY user_id, city) AS visits
    FROM city_stays JOIN home_city h USING (user_id)
), journeys AS (
    SELECT user_id, home_city, count(*) FILTER (away AND origin = home_city) AS trips,
        count(DISTINCT city) FILTER (away) AS cities_visited,
        first(city ORDER BY visits DESC, city) FILTER (away) AS top_destination
    FROM stays
    GROUP BY ALL
), calendar AS (
    SELECT user_id, count(DISTINCT ts::DATE) FILTER (city <> h.home_city) AS days_away,
        max(ts::DATE) - min(ts::DATE) + 1 AS days_known
    FROM user_activity JOIN home_city h USING (user_id)
    GROUP BY user_id
)
SELECT user_id, home_city, trips, cities_visited, days_away,
    30 * trips / days_known AS trips_per_30_days, top_destination
FROM journeys JOIN calendar USING (user_id)
