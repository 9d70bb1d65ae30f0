"""Reference implementations of two corpus queries in DuckDB SQL, without hashing, for comparison in tests."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS words
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(words) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (words) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number FROM split
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, [number, lead(number) OVER down, lead(number, 2) OVER down] AS numbers,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), runs AS (
    SELECT doc_id, numbers[1] AS low, numbers[width] AS high, contents[1:width] AS run
    FROM ahead, generate_series(1, 3) AS widths(width)
    WHERE high IS NOT NULL AND (
        width = 3 OR strlen(array_to_string(run, '')) >= 200
        OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) > 50
    )
), later AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, low) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(low, high)) AS number, true AS is_removed FROM later
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), ''), NULL)
        AS text,
    coalesce(list(number ORDER BY number) FILTER (is_removed), []) AS removed_lines,
    count(is_removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
"""
