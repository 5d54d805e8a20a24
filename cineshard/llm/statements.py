"""Reference implementations in DuckDB SQL that define the expected results of selected queries."""

EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT
    doc_id,
    max(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM texts
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents
),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, words, least(len(words), 10) AS width
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
),
windows AS (
    SELECT DISTINCT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' ')
    )) AS phrase
    FROM items
),
placed AS (
    SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
ahead AS (
    SELECT number, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM placed
),
phrases AS (
    SELECT number, place, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
),
hits AS (
    SELECT number, item_id, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (phrase)
),
totals AS (
    SELECT
        number,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY number
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (number)
"""
