-- The entries of both gazetteers that break a rule.
WITH entries AS (
    SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS located
    FROM (
        SELECT 'geo_t' AS source, * FROM geo_t
        UNION ALL SELECT 'geo_localities', * FROM geo_localities
    )
)
SELECT source, id, list_sort(list_distinct([
    if(located, NULL, 'bad_position'),
    if(timezone IN (SELECT name FROM pg_timezone_names()), NULL, 'bad_timezone'),
    if(regexp_full_match(city, ' *'), 'blank_name', NULL),
    if(count(*) OVER (PARTITION BY source, city) > 1, 'same_name', NULL),
    if(located AND min(id) OVER (PARTITION BY source, lat, lng) < id, 'shadowed', NULL)
])) AS problems
FROM entries
QUALIFY len(problems) > 0
