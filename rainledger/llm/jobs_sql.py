"""DuckDB queries for the :mod:`rainledger.llm.jobs` results that can be expressed in SQL."""

import string

_WORD = r"'[^\x20\x09-\x0D]+'"
_TEXTS = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"

EXACT_DUPLICATES = rf"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS bare FROM {_TEXTS})"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), {_WORD}) AS words
    FROM {_TEXTS}),
placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

BASE_QUALITY_RULES = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS list FROM {_TEXTS})),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS covered FROM repeated) GROUP BY doc_id),
texts AS (
    SELECT *, regexp_extract_all(text, {_WORD}) AS list,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM {_TEXTS})
SELECT doc_id, len(list) AS n_words,
       length(text) - length(regexp_replace(text, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""
