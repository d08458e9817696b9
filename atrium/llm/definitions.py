"""Brute-force reference implementations of the exact text queries, in DuckDB SQL.

Each statement reads a ``documents`` table with one row per id. The tests compare their results with
those of the Spark queries of the same names.
"""

SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), starts AS (
    SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM starts
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 3
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS reached, b.doc_id AS neighbour
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, a.n_shingles, b.doc_id, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, neighbour FROM paths JOIN links USING (reached)
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN paths USING (doc_id)
GROUP BY doc_id, n_shingles
"""

HOST_QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           source,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated_words AS (
    SELECT doc_id
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeated FROM passages)
    QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
), counts AS (
    SELECT *,
           len(words) AS n_words,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM repeated_words WHERE doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
), judged AS (
    SELECT *,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM counts
), hosts AS (
    SELECT source, count(*) AS n_docs, count(*) FILTER (failed) AS n_failed
    FROM judged WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(n_failed / n_docs) AS mean, var_pop(n_failed / n_docs) AS spread, avg(1 / n_docs) AS noise FROM hosts
), beta AS (
    SELECT mean,
           CASE WHEN mean > 0 AND mean < 1 AND noise < 1 THEN (spread / (mean * (1 - mean)) - noise) / (1 - noise) END
               AS correlation,
           CASE WHEN correlation > 0 THEN least(1000, greatest(2, 1 / correlation - 1)) ELSE 1000 END AS strength
    FROM moments
), rates AS (
    SELECT source, (SELECT (n_failed + mean * strength) / (n_docs + strength) FROM beta) AS host_failure_rate FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
       host_failure_rate
FROM judged LEFT JOIN rates USING (source)
"""

SUFFIX_ARRAY_DEDUP_SQL = r"""
WITH bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents)
), tens AS (
    SELECT *, concat(byte, lead(byte, 1) OVER along, lead(byte, 2) OVER along, lead(byte, 3) OVER along,
                     lead(byte, 4) OVER along, lead(byte, 5) OVER along, lead(byte, 6) OVER along,
                     lead(byte, 7) OVER along, lead(byte, 8) OVER along, lead(byte, 9) OVER along) AS ten
    FROM bytes
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), strings AS (
    SELECT doc_id, place, byte, concat(ten, lead(ten, 10) OVER along, lead(ten, 20) OVER along,
                                       lead(ten, 30) OVER along, lead(ten, 40) OVER along) AS string
    FROM tens
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), firsts AS (
    SELECT string, min(doc_id) AS first_id FROM strings GROUP BY string
), judged AS (
    SELECT doc_id, place, byte,
           bool_or(length(string) = 100 AND doc_id > first_id)
               OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM strings JOIN firsts USING (string)
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged
)
SELECT doc_id,
       count(byte) AS n_bytes,
       count(byte) FILTER (removed) AS n_removed,
       count(byte) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
"""
