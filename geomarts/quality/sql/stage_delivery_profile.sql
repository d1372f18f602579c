-- Daily health of the stage layer.
-- uses: stage_records
WITH marked AS (
    SELECT *, date - ts::DATE AS delay,
        event IS NOT NULL
            AND event_id > min(event_id) OVER (PARTITION BY event IS NULL, event) AS is_resent
    FROM stage_records
)
SELECT date, row_count, count(*) AS records, count(*) FILTER (is_resent) AS resent,
    count(*) FILTER (NOT located) AS unlocated, count(*) FILTER (delay > 0) AS late,
    (max(delay) FILTER (delay > 0))::INT AS max_days_late
FROM marked JOIN (SELECT date, count(*) AS row_count FROM geo_events GROUP BY date) USING (date)
GROUP BY date, row_count
