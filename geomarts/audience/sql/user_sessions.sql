-- Each user's events, cut at pauses of over 30 minutes.
-- uses: stage_records
WITH pauses AS (
    SELECT actor, ts, ts - lag(ts) OVER (PARTITION BY actor ORDER BY ts) AS pause
    FROM (SELECT DISTINCT event, actor, ts FROM stage_records)
    WHERE actor IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY actor ORDER BY ts)
        AS session_no
    FROM pauses
)
SELECT actor AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered
GROUP BY actor, session_no
