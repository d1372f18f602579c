-- Distinct users per city over 1, 7 and 30 days.
-- uses: city_events
WITH visits AS (
    SELECT DISTINCT city, date, actor FROM city_events WHERE city IS NOT NULL AND actor IS NOT NULL
)
SELECT d.city, d.date, count(DISTINCT actor) FILTER (v.date = d.date) AS users_1d,
    count(DISTINCT actor) FILTER (v.date > d.date - 7) AS users_7d,
    count(DISTINCT actor) AS users_30d
FROM (SELECT DISTINCT city, date FROM visits) d
JOIN visits v ON v.city = d.city AND v.date BETWEEN d.date - 29 AND d.date
GROUP BY d.city, d.date
