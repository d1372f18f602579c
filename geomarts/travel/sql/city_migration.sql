-- Changes of home into and out of each city, by the month in which the new home began.
-- uses: home_history
WITH moves AS (
    SELECT *, unnest([city, previous_city]) AS place FROM home_history WHERE city <> previous_city
)
SELECT place AS city, date_trunc('month', start_date)::DATE AS month,
    count(*) FILTER (place <> previous_city) AS moved_in,
    count(*) FILTER (place = previous_city) AS moved_out
FROM moves
GROUP BY ALL
