-- The five cities that each city's residents visit most.
-- uses: city_stays, home_city
WITH residents AS (
    SELECT *, count(*) OVER (PARTITION BY h.home_city) AS population FROM home_city h
), visited AS (
    SELECT home_city, city AS destination, count(DISTINCT user_id) AS travellers,
        count(*) AS visits, count(DISTINCT user_id) / max(population) AS share
    FROM city_stays JOIN residents USING (user_id)
    WHERE city <> home_city
    GROUP BY ALL
)
SELECT home_city,
    row_number() OVER (
        PARTITION BY home_city ORDER BY travellers DESC, visits DESC, destination
    )::INT AS rank,
    destination, travellers, visits, share
FROM visited
QUALIFY rank <= 5
