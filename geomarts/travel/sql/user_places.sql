-- Each user's chains of records at most 200 metres apart that span several days.
-- uses: stage_records
WITH RECURSIVE seen AS (
    SELECT actor, event_id, ts, lat, lon FROM stage_records
    WHERE located AND actor IS NOT NULL AND ts IS NOT NULL
), steps AS (
    SELECT a.event_id, b.event_id AS next_id
    FROM seen a JOIN seen b USING (actor)
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) <= 0.2
), reach AS (
    SELECT event_id, event_id AS origin FROM seen
    UNION
    SELECT next_id, origin FROM reach JOIN steps USING (event_id) WHERE origin < next_id
)
SELECT actor AS user_id, place_id, arg_min(lat, event_id) AS lat, arg_min(lon, event_id) AS lon,
    count(*) AS events, count(DISTINCT ts::DATE) AS days, min(ts) AS first_ts, max(ts) AS last_ts
FROM seen JOIN (SELECT event_id, min(origin) AS place_id FROM reach GROUP BY ALL) USING (event_id)
GROUP BY actor, place_id
HAVING days >= 2
