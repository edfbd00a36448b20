import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crosswind.llm import pii, queries
from crosswind.llm.pii_labelers import STRICT_KINDS, find_candidates
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, stored_rows

# All addresses, numbers, names and keys are synthetic test data.
REDACTION_CASES = {
    "😀 write to a.b@mail.example.com.": "😀 write to [EMAIL].",
    "host 192.0.2.7, card 4111 1111 1111 1111, +1 (555) 555-0100": "host [IP], card [CARD], [PHONE]",
    "mail jo [at] example [dot] org today": "mail [EMAIL] today",
    "please call (555) 555-0101 now": "please call [PHONE] now",
    "+1 (555) 555-0103 192.0.2.200 2001:db8::1": "[PHONE] [IP] [IP]",
    "pay to GB82 WEST 1234 5698 7654 32": "pay to [IBAN]",
    "my SSN is 123-45-6789": "my SSN is [SSN]",
    'password = "x9fk27qpz1"': 'password = "[SECRET]"',
    "Dear Jane Doe, you live at 12 Example Street": "Dear [NAME], you live at [ADDRESS]",
    "my visa card 4111-1111-1111-1112": "my visa card [CARD]",
    "4111111111111111@192.0.2.7": "[EMAIL]",
}
NON_PII_TEXTS = [
    "order 555-555-0102 and serial 4111111111111112",
    "version 300.1.2.3 of 2025-01-06 12:30:45, pages 100-200",
    "password: required",
    "the John Miller Foundation",
]


def passes_luhn(digits):
    doubled = [
        int(digit) * 2 if i % 2 else int(digit)
        for i, digit in enumerate(reversed(digits))
    ]
    return sum(map(int, "".join(map(str, doubled)))) % 10 == 0


def find_strict_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=100)
@given(st.randoms(use_true_random=True))
def test_strict_spans_match_reference_regexes(rng):
    fragments = [
        *"@@...-+ (aé0٣",
        "1.",
        "255.",
        "256",
        "0007",
        "b.c",
        "4111111111111111",
        "+1 555",
        "5550100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(100)]
    candidates = dict(find_candidates(pa.array(texts)))
    for i, text in enumerate(texts):
        assert {span[:3] for span in candidates.get(i, []) if span.certain} == set(
            find_strict_spans(text)
        ), text


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", "+1 ", "token=", "Jane ", "a (at) "]
)
def test_scans_repetitive_input_in_linear_time(piece):
    start_time = time.process_time()
    list(
        find_candidates(
            pa.array([piece * 60_000 + " a@b.example 192.0.2.7 x [at] y.example"])
        )
    )
    assert time.process_time() - start_time < 5


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    assert pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_classifier_learns_features_not_used_by_labelers():
    classifier = pii.SpanClassifier(None, np.ones(1), np.zeros(pii.NUM_FEATURES), 0.7)
    votes = np.repeat([[1], [-1]], 500, axis=0)
    features = np.repeat([[3], [4]], 500, axis=0)
    pii._train(classifier, votes, features, np.repeat([0.95, 0.05], 500))
    positive_score, negative_score = classifier.probabilities(
        np.zeros((2, 1)), np.array([[3], [4]])
    )
    assert positive_score > 0.8 and negative_score < 0.2


def test_redacts_pii_and_preserves_other_text(spark):
    texts = [
        *REDACTION_CASES,
        *NON_PII_TEXTS,
        f"{EDGE_CASE_ROWS[5][1]} end@mail.example.com",
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100)])
    redacted_df = docs.select(
        "doc_id", pii.redact(col("text"), pii.fit_span_classifier(docs))
    )
    expected = [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
        f"{EDGE_CASE_ROWS[5][1]} [EMAIL]",
    ]
    assert collect_sorted_rows(redacted_df) == sort_rows(
        [*EDGE_CASE_ROWS, *enumerate(expected, 100)]
    )


def test_classifier_falls_back_to_prior_without_candidates(spark):
    classifier = pii.fit_span_classifier(documents(spark, []))
    assert set(classifier.reliabilities) == {0.8}
    assert classifier.redact(pa.array(["call (555) 555-0101"])).to_pylist() == [
        "call [PHONE]"
    ]


def test_detects_all_strict_spans_in_sample(spark, sample_dir):
    texts = dict(stored_rows(sample_dir, "documents", "doc_id", "text"))
    actual = queries.personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any("secret" in row.spans for row in actual)
    for row in actual:
        spans = find_strict_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in STRICT_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
