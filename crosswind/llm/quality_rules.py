"""Rule-based quality filtering that compiles a table of thresholds into a single projection of built-in functions.

All metrics are computed per row, with no shuffle or Python UDF. Words are delimited by ASCII whitespace. Lines are
delimited by line feeds and only count if they contain a word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)


class Rule(NamedTuple):
    """A threshold rule: a text passes if ``count``, divided by ``per`` when set, is within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
)
# Most thresholds are those published by Rae et al. (2021).
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("letterless_words", "n_letterless_words", "n_words", at_most=0.2),
    Rule("capital_words", "n_capital_words", "n_words", at_most=0.5),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as be by for from have in is it of on that the this to was with".split(),
    *"auf das dem den der die ein eine für ist mit nicht sich und von zu".split(),
    *"au dans de des du en est et la le les par pas pour que qui un une".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), func)[0]


def _count(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by key so that duplicates are adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(get(sorted_items, index - 1)) == key(item)) | (
                key(get(sorted_items, index + 1)) == key(item)
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed integers, with the hash in the high 32 bits and the position in the low 32 bits.
    Only those with equal hashes are compared as text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_ngram(position: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(position)).cast("bigint"), 32) + position

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("place")
        )

    packed_ngrams = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW), pack_ngram
    )
    candidates = transform(
        _filter_duplicates_by_key(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    positions = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate["text"]
    )["place"]
    covered = flatten(
        transform(
            positions,
            lambda position: sequence(position, position + (_REPEAT_WINDOW - 1)),
        )
    )
    return when(size(words) > _REPEAT_WINDOW, size(array_distinct(covered))).otherwise(
        0
    )


def _lacks_lower_case(word: Column) -> Column:
    # Fast path: most words start with a lowercase letter, and a range check is much cheaper than a regex.
    return ~word.between("a", "zz") & ~word.rlike(r"\p{Ll}")


def measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference. All counts are zero for a null or empty text."""
    text = coalesce(text.cast("string"), lit(""))
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]

        def build_counts_struct(words_without_lowercase: Column) -> Column:
            counts_by_name = {
                "n_words": size(words),
                "word_chars": length(concat_ws("", words)),
                "n_symbols": regexp_count(text, lit(_SYMBOL)),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(words),
                "n_stop_words": _count(
                    words, lambda word: word.isin(stop_word_variants)
                ),
                "n_letterless_words": _count(
                    words_without_lowercase, lambda word: ~word.rlike(r"\p{L}")
                ),
                "n_capital_words": _count(
                    words_without_lowercase, lambda word: word.rlike(r"\p{Lu}")
                ),
                "n_lines": size(lines),
                "n_bullet_lines": _count(
                    lines, lambda line: line.rlike(r"^\s*[-*•‣◦]")
                ),
                "n_ellipsis_lines": _count(lines, _ends_in_ellipsis),
            }
            return struct(
                *(
                    count.cast("bigint").alias(name)
                    for name, count in counts_by_name.items()
                )
            )

        return _let(F.filter(words, _lacks_lower_case), build_counts_struct)

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        struct(all_words.alias("words"), all_lines.alias("lines")), compute_counts
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def verdict(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of a text's ``measures``, its ``failed`` rule names, and ``kept`` (true if no rule failed).

    Bounds are inclusive, and a 0/0 ratio passes. A null text is treated as empty.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = F.filter(violations, lambda name: name.isNotNull())
        return struct(
            counts.alias("measures"),
            failed.alias("failed"),
            (size(failed) == 0).alias("kept"),
        )

    return _let(measures(text, stop_words), evaluate_rules)


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows whose text passes every rule. Rows are evaluated independently and left unchanged."""
    return docs.filter(verdict(col("text"), rules)["kept"])
