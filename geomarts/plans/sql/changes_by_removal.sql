-- How each partition differs between builds with and without the closed accounts.
-- uses: remaining_events, stored_rows
SELECT table_name, partition_value,
    count(later.content) AS row_count,
    count(*) FILTER (later.content IS NULL) AS removed,
    count(*) FILTER (earlier.content IS NULL) AS added,
    count(*) FILTER (later.content <> earlier.content) AS changed
FROM {stored_rows WITH remaining_events AS geo_events} later
FULL JOIN stored_rows earlier USING (table_name, partition_value, key)
GROUP BY ALL
