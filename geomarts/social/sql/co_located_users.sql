-- Pairs who were within 200 metres and ten minutes of each other on several days.
-- uses: stage_records
SELECT a.actor AS user_left, b.actor AS user_right,
    count(DISTINCT least(a.ts, b.ts)::DATE) AS days,
    min(least(a.ts, b.ts)) AS first_ts, max(least(a.ts, b.ts)) AS last_ts
FROM stage_records a
JOIN stage_records b ON b.ts BETWEEN a.ts - INTERVAL 600 SECOND AND a.ts + INTERVAL 600 SECOND
WHERE a.located AND b.located AND a.actor - b.actor < 0
    AND 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) <= 0.2
GROUP BY ALL
HAVING days >= 2
