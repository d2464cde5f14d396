"""Simple DuckDB SQL reference implementations for the exactly computed parts of the corpus reports."""

import string

from vacancylake.llm.texts import ALNUM_WORD_PATTERN, WHITESPACE_DELIMITED_WORD_PATTERN

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALNUM_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, '{ALNUM_WORD_PATTERN}')"
_WHITESPACE_DELIMITED_WORDS = (
    f"regexp_extract_all({_LOWERCASE_TEXT}, '{WHITESPACE_DELIMITED_WORD_PATTERN}')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_HITS = f"""
WITH
texts AS (SELECT doc_id, {_ALNUM_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALNUM_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
wanted AS (
    SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM texts)),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM runs JOIN wanted USING (run)),
found AS (SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

QUOTED_LICENSES = f"""
WITH
texts AS (SELECT doc_id, {_ALNUM_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([
        CASE WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
             WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
             WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
        FOR i IN range(1, len(words) + 1)]) AS name
    FROM texts),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM places WHERE name IS NOT NULL GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(names, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WHITESPACE_DELIMITED_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
