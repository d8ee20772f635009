"""Independent DuckDB SQL reference implementations of the exact queries."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1),
        lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM texts WHERE kind = 'item' AND len(words) > 0),
sizes AS (SELECT DISTINCT size FROM windows),
passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM texts JOIN sizes ON size <= len(words) WHERE kind = 'doc'),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found ON doc_id = id WHERE kind = 'doc'"""
