"""Reference DuckDB SQL for validating the results of ``queries`` on any dataset."""

# Use translate() because DuckDB's lower() would also lower-case non-ASCII letters.
_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_EXPR} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0),
windows AS (
    SELECT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM sized)
),
places AS (
    SELECT doc_id, place, array_to_string(words[place : place + width - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM texts JOIN (SELECT DISTINCT width FROM sized) ON width <= len(words)
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM places JOIN windows USING (passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
