import random
import re
from collections import Counter

from pyspark.sql.functions import array, array_join, col, inline

from crosswind.llm import queries
from crosswind.llm.quality_rules import Rule, filter_by_quality_rules, measures, verdict
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    stored_rows,
    words_of,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_LINES = [f"the {prose(seed, 9)}" for seed in range(10)]


def reference_counts(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aaAb#😀   \n\n\r\u00a0", k=rng.randint(0, 40)))
        for _ in range(1500)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*random_texts, "a a a", "a a a a", "a b c x a b c", "x" * 300_000], 100
        ),
    ]
    counts_df = documents(spark, rows).select(
        "doc_id", inline(array(measures(col("text"))))
    )
    assert collect_sorted_rows(counts_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    words = " ".join(GOOD_LINES).split()
    cases = {
        "": "\n".join(GOOD_LINES),
        "length": " ".join(words[:49]),
        "repeated_words": " ".join(words + words[:60]),
        "word_length": " ".join(word if word == "the" else word * 4 for word in words),
        "symbols": " ".join(words) + " #" + "#" * 10,
        "stop_words": prose(1),
        "letterless_words": " ".join([*words, *map(str, range(1000, 1040))]),
        "capital_words": " ".join(words).upper(),
        "duplicate_lines": "\nagain\n".join(GOOD_LINES),
        "bullet_lines": "\n".join(f" •{line} the" for line in GOOD_LINES),
        "ellipsis_lines": "... \n".join(GOOD_LINES),
    }
    docs = documents(
        spark, [*enumerate(cases.values()), (50, " ".join(words[:50])), (51, None)]
    )
    actual = collect_sorted_rows(
        docs.select("doc_id", array_join(verdict(col("text"))["failed"], ","))
    )
    assert [failed_rules for _, failed_rules in actual] == [*cases, "", "length"]
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (50,)]


def test_filter_accepts_custom_rules(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    assert collect_sorted_rows(
        filter_by_quality_rules(docs, [Rule("brief", "n_words", at_most=2)]), "doc_id"
    ) == [(1,), (3,)]
    assert (
        filter_by_quality_rules(docs, []).count() == 3
        and filter_by_quality_rules(documents(spark, [])).isEmpty()
    )


def test_rules_run_in_single_pass_without_python_udfs_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(docs.select(verdict(col("text")).alias("verdict")))
    assert not re.search("Python|Arrow|Pandas|Exchange|Generate", plan)
    assert (
        get_physical_plan(queries.quality_verdicts(spark, sample_dir)).count("split(")
        == 1
    )


def test_sample_verdicts_match_reference_counts_and_labels(spark, sample_dir):
    texts = dict(stored_rows(sample_dir, "documents", "doc_id", "text"))
    labels = dict(stored_rows(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row[1:6] == reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
