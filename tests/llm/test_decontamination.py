import random
import re
import unicodedata

import pyarrow as pa
import pytest

from crosswind.llm import decontamination, queries, tables
from crosswind.llm.alignment import smith_waterman
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, stored_rows

ITEM = prose("item", 40, "yy").split()
LONG_ITEM = prose("long item", 500, "yy").split()


def reference_alignment(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(0)
    items, passages = (
        [rng.choices(range(5), k=rng.randint(1, max_len)) for _ in range(600)]
        for max_len in (12, 30)
    )
    for item, passage, result in zip(
        items, passages, smith_waterman(pa.array(items), pa.array(passages)).to_pylist()
    ):
        assert result["score"] == reference_alignment(item, passage)
        assert result["score"] == reference_alignment(
            item, passage[result["start"] : result["end"]]
        )


def embed_in_prose(words, before=100):
    return f"{prose('before', before)} {' '.join(words)} {prose('after', 50)}"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "0 AS part", "0 AS words"
    )


@pytest.mark.parametrize("filter_bits", [64, decontamination._MAX_FILTER_BITS])
def test_detects_near_duplicates_without_false_positives(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", filter_bits - 64)
    leaked = {
        20: embed_in_prose(ITEM, before=70_000),
        21: embed_in_prose([f"{word.upper()},\n" for word in ITEM]),
        22: embed_in_prose(
            ["other" if i % 5 == 4 else word for i, word in enumerate(ITEM)]
        ),
        23: embed_in_prose(
            [
                f"{word} extra" if i % 6 == 5 else word
                for i, word in enumerate(ITEM)
                if i % 11
            ]
        ),
        24: embed_in_prose(ITEM[20:] + ITEM[:20]),
        25: embed_in_prose(LONG_ITEM[440:470]),
        **{doc_id: embed_in_prose(ITEM, before=doc_id) for doc_id in range(30, 130)},
    }
    clean = [
        (200, embed_in_prose(ITEM[:6])),
        (201, embed_in_prose(random.Random(1).sample(ITEM, len(ITEM)))),
        (21, "shares an id"),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *leaked.items(), *clean, (None, embed_in_prose(ITEM))]
    )
    items = [
        (1, " ".join(ITEM)),
        (1, " ".join(ITEM)),
        (None, " ".join(LONG_ITEM)),
        (3, None),
        (4, ""),
        (5, "One"),
    ]

    leaks_df = tables.materialize_table(
        decontamination.find_leaks(docs_df, make_benchmark_df(spark, items))
    )

    report = decontamination.build_contamination_report(docs_df, leaks_df).collect()
    assert len(report) == docs_df.count()
    contaminated_by_id = {row.doc_id: row for row in report if row.contaminated}
    assert contaminated_by_id.keys() == {*leaked, None}
    assert tuple(contaminated_by_id[20])[2:] == (1, 1, 80, 1.0, 70_000, 70_040)
    clean_df = decontamination.drop_contaminated(docs_df, leaks_df)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS + clean)
    )


def test_seed_selection_excludes_frequent_ngrams(spark):
    docs_df = documents(spark, [(doc_id, "of the and " * 500) for doc_id in range(20)])
    chunks_df = decontamination._chunk_benchmark_items(
        make_benchmark_df(spark, [(1, f"of the and of the {' '.join(ITEM)}")]), 3
    )
    seeds = {
        seed
        for (seed,) in collect_sorted_rows(
            decontamination.select_rare_seeds(chunks_df, docs_df, 3, 1e-7), "seed"
        )
    }
    ngrams = chunks_df.first().seeds
    assert seeds.isdisjoint(ngrams[:3]) and seeds.issuperset(ngrams[5:])


def test_empty_benchmark_returns_no_leaks(spark):
    assert decontamination.find_leaks(
        documents(spark, EDGE_CASE_ROWS[:5]), make_benchmark_df(spark, [])
    ).isEmpty()


def test_sample_contamination_matches_brute_force_search(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(text) for (text,) in stored_rows(sample_dir, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_salting_skewed_keys_preserves_all_matches(spark):
    item = prose("item", 30)
    rows = [
        *((doc_id, item) for doc_id in range(20)),
        *[(20, item), (None, item), (21, prose(21, lang="yy"))] * 8,
    ]
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame([(7, item)], "item_id long, text string")

    leaks_df = decontamination.find_leaks(docs_df, benchmark_df, rows_per_lane=3)
    report_df = decontamination.build_contamination_report(
        docs_df, leaks_df, rows_per_lane=3
    )

    expected = (
        [(None, 7)] * 8
        + [(doc_id, 7) for doc_id in range(20)]
        + [(20, 7)] * 8
        + [(21, None)] * 8
    )
    assert collect_sorted_rows(report_df, "doc_id", "item_id") == expected


def test_phrase_overlap_with_short_item_is_not_flagged(spark):
    items = [
        (1, "Who painted the old harbour?"),
        (2, "Name the longest river of the far north."),
    ]
    leaked = [
        (1, "who painted the old harbour"),
        (2, "name the largest river of the far north"),
    ]
    clean = [
        (3, "who painted the old barn"),
        (4, "painted the old harbour"),
        (5, "river of the far north"),
    ]
    docs_df = documents(
        spark, [(doc_id, embed_in_prose([text])) for doc_id, text in leaked + clean]
    )
    leaks_df = decontamination.find_leaks(docs_df, make_benchmark_df(spark, items))
    assert collect_sorted_rows(leaks_df, "key.doc_id", "item_id") == [(1, 1), (2, 2)]


def test_equivalent_unicode_forms_match_exactly(spark):
    item = "Dès août, l'élève préféré récite déjà célèbres poèmes légers, près d'église fermée, fidèle à l'été."
    fullwidth = "".join(
        chr(ord(char) + 0xFEE0) if char.isascii() and char.isalpha() else char
        for char in item
    )
    variants = [unicodedata.normalize("NFD", item), fullwidth, item.replace("fi", "ﬁ")]
    docs_df = documents(
        spark,
        [
            (doc_id, embed_in_prose([variant]))
            for doc_id, variant in enumerate(variants)
        ],
    )
    leaks_df = decontamination.find_leaks(
        docs_df, make_benchmark_df(spark, [(1, item)])
    )
    assert collect_sorted_rows(leaks_df, "key.doc_id", "similarity") == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
    ]
