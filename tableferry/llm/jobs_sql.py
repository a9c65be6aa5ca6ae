"""DuckDB queries for the corpus job outputs that do not depend on a fitted model."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_PLAIN_WORD_PATTERN}) AS w FROM benchmark),
docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_PLAIN_WORD_PATTERN}) AS w FROM documents),
windows AS (
    SELECT DISTINCT item_id, w[place:place + 12] AS phrase
    FROM (SELECT item_id, w, unnest(range(1, greatest(len(w) - 11, 2))) AS place FROM items WHERE len(w) > 0)
),
continuations AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs)
),
phrases AS (
    SELECT doc_id, place, ahead[1:size] AS phrase
    FROM continuations JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

JUNK_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_TOKEN_PATTERN}) AS w,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WHITESPACE_TOKEN_PATTERN})] AS lines
    FROM documents
),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (SELECT * FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words, 0) AS n_repeat_words, len(w) < 50 OR 100 * coalesce(words, 0) > 50 * len(w) AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""
