"""DuckDB reference queries used to validate operator output."""

# Compares all pairs of lines, so only suitable for small tables. Requires unique, non-null ids.
DEDUPLICATED_LINES = r"""
WITH RECURSIVE lines AS (
    SELECT doc_id, unnest(parts) AS raw, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(raw, ' ' || chr(9) || chr(13)) AS line FROM lines
), shingles AS (
    SELECT DISTINCT line, substr(line, start, 7) AS shingle
    FROM (
        SELECT line, unnest(range(1, greatest(length(line) - 6, 1) + 1)) AS start
        FROM (SELECT DISTINCT line FROM trimmed WHERE line <> '')
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY line) AS size FROM shingles
), links AS (
    SELECT one.line, two.line AS other
    FROM sized AS one JOIN sized AS two USING (shingle)
    GROUP BY one.line, two.line, one.size, two.size
    HAVING 5 * count(*) >= 4 * (one.size + two.size - count(*))
), reached AS (
    SELECT line, other FROM links
    UNION
    SELECT reached.line, links.other FROM reached JOIN links ON reached.other = links.line
), judged AS (
    SELECT trimmed.*,
           line = ''
               OR row_number() OVER (PARTITION BY component ORDER BY doc_id, number) = 1 AS stays
    FROM trimmed
    LEFT JOIN (SELECT line, min(other) AS component FROM reached GROUP BY line) USING (line)
)
SELECT doc_id,
       CASE WHEN count(raw) > 0
            THEN coalesce(string_agg(raw, chr(10) ORDER BY number) FILTER (stays), '') END AS text,
       count(raw) AS n_lines,
       count(raw) FILTER (NOT stays) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
