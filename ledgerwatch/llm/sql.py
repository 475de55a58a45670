"""Independent DuckDB SQL reference implementations of two corpus jobs. Ids must be unique."""

import string

from ledgerwatch.llm.text_counts import STOP_WORDS

_ASCII_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LOWERCASE_WORDS = (
    rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_REPORT = f"""
WITH texts AS (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_LOWERCASE_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items)
    WHERE len(words) > 0
),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
passages AS (
    SELECT doc_id, place, words[1:width] AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

QUALITY_RULE_REPORT = rf"""
WITH texts AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeated AS (
    SELECT doc_id, place FROM ahead WHERE len(passage) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
),
echoes AS (SELECT doc_id, count(*) AS n FROM ahead WHERE passage[1] = passage[2] GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(whole, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
           len([word FOR word IN words IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) AS n_stop_words,
           coalesce(echoes.n, 0) AS n_echo_words, coalesce(repeats.n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN echoes USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN n_repeat_words > 0.3 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_capitals > 0.3 * word_chars THEN 'shouting' END,
        CASE WHEN n_non_letters > 0.5 * word_chars THEN 'few_letters' END,
        CASE WHEN n_words >= 50 AND n_stop_words < 0.02 * n_words THEN 'few_stop_words' END,
        CASE WHEN n_echo_words > 0.25 * n_words THEN 'echoed_words' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words < 2 * n_lines THEN 'short_lines' END,
        CASE WHEN n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_ellipsis_lines > 0.5 * n_lines THEN 'ellipsis_lines' END
    ) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""
