"""DuckDB equivalents of the queries that can be expressed in SQL."""

COMMON_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS MATERIALIZED (
    SELECT document, doc_id, position, line,
           translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT document, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS position FROM split)
), common AS (
    SELECT line_key, true AS dropped FROM lines WHERE line_key <> '' GROUP BY 1 HAVING count(DISTINCT document) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (line_key)
GROUP BY document, doc_id
"""

BENCHMARK_LEAKS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, words[place + 1:place + 10] AS run
    FROM (SELECT id, words, unnest(range(greatest(len(words) - 9, 1))) AS place FROM texts WHERE is_item)
    WHERE len(words) > 0
), places AS (
    SELECT number, unnest(range(len(words))) AS place,
           unnest([words[place + 1:place + 10] FOR place IN range(len(words))]) AS following
    FROM texts WHERE NOT is_item
), hits AS (
    SELECT number, item_id, unnest(range(place, place + len(run))) AS word
    FROM places, (SELECT DISTINCT len(run) AS width FROM windows), windows
    WHERE following[1:width] = run
), found AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY 1
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(list_count(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (number)
WHERE NOT is_item
"""
