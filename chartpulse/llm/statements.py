"""Reference DuckDB queries for some of the reports, run on views named after the tables.

They are written for clarity rather than scale. Tests compare the reports against their results.
"""

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

NEAR_COPIES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS total
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS list
        FROM documents
    )
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text
    ) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 4 <= total
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles AS x JOIN shingles AS y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
        GROUP BY ALL
    )
    JOIN sizes AS of_a ON of_a.doc_id = a
    JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 80 * (of_a.size + of_b.size - shared)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT
    doc_id,
    coalesce(any_value(size), 0) AS n_shingles,
    min(other) AS component_id,
    min(other) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
