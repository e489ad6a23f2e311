"""Reference SQL implementations of selected corpus jobs with their default settings.

The queries target DuckDB and are not designed to scale. Tests compare job output against them.
"""

from __future__ import annotations

from clickpath.llm.quality import STOP_WORDS

_LANGUAGES = tuple(STOP_WORDS)
_STOP_WORDS = tuple(sorted({word for words in STOP_WORDS.values() for word in words}))

QUALITY_RULES = rf"""
WITH parts AS (
    SELECT row_number() OVER () AS row, doc_id, lang, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM parts
), fives AS (
    SELECT row, start, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
        || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
    FROM placed
    WINDOW w AS (PARTITION BY row ORDER BY start)
), windows AS (
    SELECT row, start, count(five) OVER (PARTITION BY row, five) AS times
    FROM fives
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM windows, range(5) AS steps(step)
    WHERE times > 1
    GROUP BY row
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        len(list_filter(list_zip(words, words[2:]), lambda p: p[1] = p[2])) AS echoes,
        len(lines) AS n_lines,
        len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) AS alphabetic,
        len(list_filter(words, lambda w: lower(w) IN {_STOP_WORDS})) AS stop_words,
        coalesce(lang IN {_LANGUAGES}, true) AS has_list,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•]'))) AS bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\s\v]*$'))) AS ellipses
    FROM parts LEFT JOIN repeats USING (row)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'n_words', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words AND n_words > 0, 'symbol_ratio', NULL),
        if(n_words >= 50 AND 10 * alphabetic < 6 * n_words, 'alphabetic_ratio', NULL),
        if(n_words >= 50 AND has_list AND 50 * stop_words < n_words, 'stop_word_ratio', NULL),
        if(10 * n_dup_lines > 4 * n_lines, 'dup_line_ratio', NULL),
        if(n_words >= 50 AND 10 * bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
        if(n_words >= 50 AND 10 * ellipses > 3 * n_lines, 'ellipsis_line_ratio', NULL),
        if(5 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
        if(10 * echoes > 4 * n_words, 'echo_word_ratio', NULL)
    ) AS failed_rules
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""

LINE_DEDUP = r"""
WITH pages AS (
    SELECT row_number() OVER () AS row, doc_id, source, text, string_split(text, chr(10)) AS parts,
        count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), lines AS (
    SELECT row, source, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM pages
), judged AS (
    SELECT row, line, number, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
        count(DISTINCT row) OVER (PARTITION BY source, bare) AS n,
        bare <> '' AND n >= 5 AND 50 * n > host_pages AS dropped
    FROM lines
), edited AS (
    SELECT row, count(*) FILTER (dropped) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '') AS text
    FROM judged
    GROUP BY row
)
SELECT doc_id, source, edited.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM pages LEFT JOIN edited USING (row)
"""
