"""DuckDB reference SQL for the exact corpus queries, used to compute expected results in tests."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_WORD_PATTERN}) AS words FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), shingle AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM word QUALIFY place = 1 OR place + 4 <= n
), size AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
), link AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingle x JOIN shingle y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
          GROUP BY ALL)
    JOIN size x ON x.doc_id = a JOIN size y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN link ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM link WHERE a = doc_id) AS n_links
FROM size JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH doc AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_TERM_PATTERN}) AS words FROM documents
), item AS (
    SELECT item_id, regexp_extract_all({_LOWER_CASE}, {_TERM_PATTERN}) AS words FROM benchmark
), passage AS (
    SELECT item_id, words[start:start + 9] AS passage
    FROM item, generate_series(1, greatest(len(words) - 9, 1)) AS starts(start)
    WHERE len(words) > 0
), word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM doc
), ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM word
), hit AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM (SELECT *, ahead[1:width] AS passage
          FROM ahead, (SELECT DISTINCT len(passage) AS width FROM passage)
          WHERE len(ahead) >= width)
    JOIN passage USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(place) > 0 AS contaminated
FROM doc LEFT JOIN hit USING (doc_id) GROUP BY doc_id, len(words)
"""
