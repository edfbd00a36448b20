"""Reference SQL for the corpus queries, used to validate their results in DuckDB against a ``documents`` view."""

from crosswind.llm.quality_rules import STOP_WORDS

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, doc_id, coalesce(text, '') AS text FROM documents
), stop_words AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest({list(STOP_WORDS)}) AS listed(word)
), words AS (
    SELECT row_key, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT row_key, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM texts)
), phrases AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM words
    WINDOW in_text AS (PARTITION BY row_key ORDER BY place)
), marked_words AS (
    SELECT row_key, word, word IN (FROM stop_words) AS is_stop_word,
        bool_or(opens_repeat) OVER (PARTITION BY row_key ORDER BY place ROWS 2 PRECEDING) AS is_repeated
    FROM (SELECT *, count(phrase) OVER (PARTITION BY row_key, phrase) > 1 AS opens_repeat FROM phrases)
), word_counts AS (
    SELECT row_key,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (is_repeated) AS n_repeat_words,
        count(*) FILTER (is_stop_word) AS n_stop_words,
        count(*) FILTER (NOT regexp_matches(word, '\pL')) AS n_letterless_words,
        count(*) FILTER (regexp_matches(word, '\p{{Lu}}') AND NOT regexp_matches(word, '\p{{Ll}}')) AS n_capital_words
    FROM texts LEFT JOIN marked_words USING (row_key)
    GROUP BY row_key
), lines AS (
    FROM (SELECT row_key, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), line_counts AS (
    SELECT row_key,
        count(line) AS n_lines,
        count(line) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')) AS n_bullet_lines,
        count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')) AS n_ellipsis_lines
    FROM texts LEFT JOIN lines USING (row_key)
    GROUP BY row_key
), judged AS (
    SELECT doc_id, n_words, word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        n_dup_lines, n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(',',
            if(n_words < 50, 'length', NULL),
            if(n_repeat_words > 0.5 * n_words, 'repeated_words', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
            if(n_symbols > 0.1 * n_words, 'symbols', NULL),
            if(n_stop_words < 0.02 * n_words, 'stop_words', NULL),
            if(n_letterless_words > 0.2 * n_words, 'letterless_words', NULL),
            if(n_capital_words > 0.5 * n_words, 'capital_words', NULL),
            if(n_dup_lines > 0.3 * n_lines, 'duplicate_lines', NULL),
            if(n_bullet_lines > 0.9 * n_lines, 'bullet_lines', NULL),
            if(n_ellipsis_lines > 0.3 * n_lines, 'ellipsis_lines', NULL)
        ) AS failed_rules
    FROM texts JOIN word_counts USING (row_key) JOIN line_counts USING (row_key)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
"""

# Bigram language model. The empty string is both the start-of-sequence and the end-of-sequence token.
LANGUAGE_MODEL_SCORES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, doc_id,
        -- The CRC-32 of the id's digits, a bit at a time.
        xor(4294967295, list_reduce(
            list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda crc, code: list_reduce(
                range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, code)
            ),
            4294967295
        )) % 5 AS fold,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row_key, doc_id, fold, unnest([''] || found) AS previous, unnest(found || ['']) AS word
    FROM (SELECT *, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS found FROM texts)
), counts AS (
    SELECT 2 - grouping(previous) AS size, previous, word, count(*) AS n
    FROM tokens
    WHERE fold <> 1
    GROUP BY GROUPING SETS ((word), (previous, word))
), frequencies AS (
    SELECT size, n, n * count(*) AS mass FROM counts GROUP BY size, n
), cutoffs AS (
    SELECT size, coalesce(sum(mass) FILTER (n = 6), 0) / sum(mass) FILTER (n = 1) AS beyond
    FROM frequencies
    GROUP BY size
), discounts AS (
    SELECT own.size, own.n, (above.mass / own.mass - beyond) / (1 - beyond) AS factor
    FROM frequencies AS own
    JOIN cutoffs USING (size)
    JOIN frequencies AS above ON above.size = own.size AND above.n = own.n + 1
    WHERE own.n <= 5 AND beyond < 1 AND factor > 0 AND factor < 1
), discounted AS MATERIALIZED (
    SELECT size, previous, word, n, n * coalesce(factor, 1) AS kept FROM counts LEFT JOIN discounts USING (size, n)
), totals AS (
    SELECT sum(n)::BIGINT AS train_tokens, count(*) AS types, sum(n - kept) AS freed, (freed = 0)::INT AS extra
    FROM discounted
    WHERE size = 1
), words AS (
    SELECT word, n, kept / (train_tokens + extra) AS probability FROM discounted, totals WHERE size = 1
), pairs AS (
    FROM discounted WHERE size = 2
), contexts AS (
    SELECT previous, seen + extra AS total, (freed + extra) / total / (1 - below) AS weight
    FROM (
        SELECT previous, sum(pairs.n) AS seen, sum(pairs.n - kept) AS freed, (freed = 0)::INT AS extra,
            sum(probability) AS below
        FROM pairs JOIN words USING (word)
        GROUP BY previous
    )
)
SELECT doc_id, coalesce(fold = 1, false) AS held_out, count(*) AS n_tokens, count(words.n) AS n_known, train_tokens,
    sum(log10((coalesce(words.n, 0) + 0.5) / (train_tokens + 0.5 * (types + 1)))) AS base_score,
    sum(log10(coalesce(
        pairs.kept / total,
        coalesce(weight, 1) * coalesce(probability, (freed + extra) / (train_tokens + extra) / (types + 1))
    ))) AS score
FROM tokens LEFT JOIN words USING (word) LEFT JOIN contexts USING (previous) LEFT JOIN pairs USING (previous, word),
    totals
GROUP BY row_key, doc_id, fold, train_tokens
"""
