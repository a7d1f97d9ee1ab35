"""DuckDB SQL reference implementations of the exact corpus queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT row, item_id, is_document, len(words) AS n_words,
           unnest(range(len(words))) AS first, unnest(words) AS word
    FROM split
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM words
), windows AS (
    SELECT item_id, len(next_words) AS width, next_words AS spelled
    FROM ahead WHERE NOT is_document AND len(next_words) = least(n_words, 13)
), stretches AS (
    SELECT row, first, width, next_words[1:width] AS spelled
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(next_words)
    WHERE is_document
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT row, item_id, unnest(range(first, first + width)) AS word
        FROM stretches JOIN windows USING (width, spelled)
    ) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row) WHERE is_document
"""

QUALITY_BASE_COUNTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row, first, list(word) OVER (
        PARTITION BY row ORDER BY first ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS spelled
    FROM (SELECT row, unnest(range(len(words))) AS first, unnest(words) AS word FROM split)
    QUALIFY len(spelled) = 8
), repeats AS (
    SELECT row, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT row, unnest(range(first, first + 8)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, spelled) > 1)
    ) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (row)
"""
