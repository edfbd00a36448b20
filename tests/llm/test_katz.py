import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from crosswind.llm import queries
from crosswind.llm.katz import KatzModel, fit_katz_model, good_turing_discounts
from crosswind.llm.katz_scoring import score_documents
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, stored_rows, words_of

END_TOKEN = " "


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for offset in range(order):
                    self.after[tuple(context[offset:])][word] += 1
        frequencies = defaultdict(Counter)
        for context, counts in self.after.items():
            frequencies[len(context)].update(counts.values())
        self.discounts = [
            good_turing_discounts(frequencies[length]) for length in range(order)
        ]
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def grams(self, text):
        tokens = [END_TOKEN] * (self.order - 1) + words_of(text) + [END_TOKEN]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def _seen(self, context):
        counts = self.after[context]
        discounted = {
            word: count * self.discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def _weight(self, context):
        seen_probs = self.seen(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )

    def probability(self, context, word):
        seen_probs = self.seen(context)
        if word in seen_probs:
            return seen_probs[word]
        if not context:
            return self.unseen()
        return self.weight(context) * self.probability(context[1:], word)

    @cache
    def unseen(self):
        return (1 - math.fsum(self.seen(()).values())) / (len(self.after[()]) + 1)

    def row(self, doc_id, text):
        ngrams = self.grams(text)
        word_counts = self.after[()]
        smoothed_total = word_counts.total() + 0.5 * (len(word_counts) + 1)
        unigram_log_prob = sum(
            math.log10((word_counts[ngram[-1]] + 0.5) / smoothed_total)
            for ngram in ngrams
        )
        log_prob = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            doc_id,
            len(ngrams),
            sum(ngram[-1] in word_counts for ngram in ngrams),
            unigram_log_prob,
            log_prob,
        )


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.45))}" for _ in range(rng.randint(0, 90))
    )


TRAINING_ROWS = [
    *enumerate(map(zipf_text, range(300)), 100),
    *EDGE_CASE_ROWS[:5],
    *EDGE_CASE_ROWS[6:],
]


def assert_same_scores(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sort_rows(expected)):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-8
        )


def test_total_discount_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35, 9: 10}
    discounts = good_turing_discounts(frequencies)
    assert (
        discounts[1] == pytest.approx((2 * 300 / 1000 - 0.21) / (1 - 0.21))
        and discounts[6] == 1
    )
    assert sum(
        (1 - discounts[count]) * count * frequencies[count] for count in range(1, 6)
    ) == pytest.approx(1000)
    assert (
        set(good_turing_discounts({}))
        == set(good_turing_discounts({1: 2, 2: 9}))
        == {1}
    )


@pytest.mark.parametrize(("order", "lexicon_size"), [(2, 1 << 20), (3, 12)])
def test_scores_match_reference_and_probabilities_sum_to_one(
    spark, tmp_path, order, lexicon_size
):
    model = fit_katz_model(
        documents(spark, TRAINING_ROWS),
        order,
        tokens_per_shard=1000,
        lexicon_size=lexicon_size,
    )
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], order)
    assert (model.smoothing.discounts[:, 1] < 1).all()
    eval_rows = [*EDGE_CASE_ROWS, *enumerate(map(zipf_text, range(280, 340)), 100)]
    model.save(str(tmp_path))

    actual = collect_sorted_rows(
        score_documents(
            documents(spark, eval_rows), KatzModel.load(spark, str(tmp_path))
        )
    )

    assert_same_scores(actual, [reference.row(*row) for row in eval_rows])
    vocabulary = list(reference.after[()])
    for context in [
        ("w1", "w1"),
        ("w2", "w1"),
        (END_TOKEN, END_TOKEN),
        ("never", "w3"),
        ("w1", "never"),
        (END_TOKEN, "one"),
    ]:
        oov_mass = (len(vocabulary) + 1) * reference.probability(
            context[1 - order :], "unseen"
        )
        assert oov_mass + sum(
            reference.probability(context[1 - order :], word) for word in vocabulary
        ) == pytest.approx(1)


def test_shards_stay_balanced_with_skewed_context(spark):
    rows = [
        (doc_id, " ".join(f"hot w{doc_id}x{i}" for i in range(100)))
        for doc_id in range(100)
    ]
    model = fit_katz_model(documents(spark, rows), tokens_per_shard=1000)
    shard_sizes = [
        len(packed)
        for (packed,) in collect_sorted_rows(
            model.counts.filter("length = 2"), "packed"
        )
    ]
    assert len(shard_sizes) > 20 and max(shard_sizes) < 1.5 * min(shard_sizes)


def test_empty_tables(spark):
    model = fit_katz_model(documents(spark, []))
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0, 0)]
    assert score_documents(documents(spark, []), model).isEmpty()


def test_sample_scoring_excludes_held_out_fold_from_training(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out],
        queries.LANGUAGE_MODEL_ORDER,
    )

    actual = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))

    assert {row[0] for row in actual if row[1]} == held_out and {
        row[4] for row in actual
    } == {reference.after[()].total()}
    assert_same_scores(
        [(row[0], *row[2:4], *row[5:]) for row in actual],
        [reference.row(*row) for row in rows],
    )
