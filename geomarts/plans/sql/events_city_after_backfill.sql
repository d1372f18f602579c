-- Every event once, with the cities of February 2025 taken from the next gazetteer snapshot.
-- uses: events_city, nearest_next_city
SELECT e.* REPLACE (n.dist AS dist, n.city AS city, n.timezone AS timezone)
FROM events_city e JOIN nearest_next_city n USING (event_id)
WHERE date BETWEEN '2025-02-01' AND '2025-02-28'
UNION ALL
FROM events_city WHERE date NOT BETWEEN '2025-02-01' AND '2025-02-28'
