"""Detect and redact PII using weak supervision (Ratner et al., 2016).

Labeling functions (labelers) vote on every candidate span in the corpus. Spark counts each vote pattern, and
expectation-maximization estimates the reliability of each labeler from those counts. The resulting posteriors serve as
soft labels for training a span classifier, which also uses the span's shape and surrounding words as features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, pmod, xxhash64

from crosswind.llm import tables
from crosswind.llm.batches import map_texts, split_text_batches
from crosswind.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates

NUM_FEATURES = 1 << 14

# The prior on labeler reliability is equivalent to 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Use large slices because Arrow recompiles the trigger regexes for every slice.
_SLICE_BYTES = 4 << 20
_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)


def _apply_labelers(spans: list[Candidate]) -> list[list[int]]:
    return [[labeler(span) for labeler in LABELERS] for span in spans]


def _extract_features(span: Candidate) -> list[int]:
    """Return the features of a span, hashed so that no PII is stored or collected for training."""
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d]+", "a", span.value))
    features = (
        "",
        shape,
        len(span.value).bit_length(),
        span.value[:2],
        span.before[-1:],
        span.before[-2:-1],
        span.after,
    )
    return [
        zlib.crc32(f"{span.kind} {i} {feature}".encode()) % NUM_FEATURES
        for i, feature in enumerate(features)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of PII for each row of votes, assuming independent labeler errors."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    patterns: np.ndarray, counts: np.ndarray, n_iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's probability of voting correctly by expectation-maximization over vote pattern counts."""
    reliabilities = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    # Ignore patterns with fewer than two votes, which carry no information about labeler reliability.
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    for _ in range(n_iterations):
        posteriors = compute_posteriors(patterns, reliabilities)[:, None]
        expected_correct = counts @ (
            (patterns > 0) * posteriors + (patterns < 0) * (1 - posteriors)
        )
        reliabilities = (
            (expected_correct + _PRIOR_RIGHT)
            / (counts @ (patterns != 0) + _PRIOR_VOTES)
        ).clip(0.5, 0.99)
    return reliabilities


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's labeler votes and hashed features."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray
    threshold: float

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            votes @ self.vote_weights + self.feature_weights[features].sum(axis=1)
        )

    def _accepted(self, candidates: list[Candidate]) -> list[Candidate]:
        """Return all certain spans, plus the uncertain spans that meet the threshold.

        Overlaps between uncertain spans are resolved by earliest start, then greatest length.
        """
        spans = [span for span in candidates if span.certain]
        if uncertain := sorted(
            (span for span in candidates if not span.certain),
            key=lambda s: (s.start, -s.end),
        ):
            probs = self.probabilities(
                np.array(_apply_labelers(uncertain)),
                np.array(list(map(_extract_features, uncertain))),
            )
            last_end = 0
            for span, probability in zip(uncertain, probs):
                if probability >= self.threshold and span.start >= last_end:
                    spans.append(span)
                    last_end = span.end
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def find(self, texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: [span[:4] for span in self._accepted(spans)]
            for row, spans in find_candidates(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPAN_LIST_TYPE
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Replace PII spans with placeholders, returning null for texts with nothing to redact."""
        redacted: list[str | None] = [None] * len(texts)
        for row, candidates in find_candidates(texts):
            text, parts, last_end = texts[row].as_py(), [], 0
            for span in self._accepted(candidates):
                if span.start >= last_end:
                    parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
                last_end = max(last_end, span.end)
            if parts:
                redacted[row] = "".join([*parts, text[last_end:]])
        return pa.array(redacted, pa.string())


def _label_candidates(docs: DataFrame) -> DataFrame:
    schema = pa.schema({"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            spans = [
                span
                for _, candidates in find_candidates(batch["text"])
                for span in candidates
            ]
            yield pa.record_batch(
                [_apply_labelers(spans), list(map(_extract_features, spans))],
                schema=schema,
            )

    return docs.select(col("text").cast("string")).mapInArrow(
        label_partition, "votes array<tinyint>, features array<int>"
    )


def fit_span_classifier(
    docs: DataFrame, sample_rows: int = 20_000, threshold: float = 0.7
) -> SpanClassifier:
    """Estimate reliabilities from all candidates in ``text``, and train on at most ``sample_rows`` distinct candidates.

    The sample is stratified evenly across the vote patterns, of which there are at most ``3 ** len(LABELERS)``.
    If there are no candidates, the labelers keep their prior reliability.
    """
    candidates = tables.materialize_table(
        _label_candidates(docs).groupBy("votes", "features").count()
    )
    patterns = candidates.groupBy("votes").agg(
        F.sum("count").alias("uses"), count("*").alias("different")
    )
    pattern_rows = sorted(patterns.collect())
    vote_matrix = np.array([row.votes for row in pattern_rows]).reshape(
        -1, len(LABELERS)
    )
    reliabilities = estimate_reliabilities(
        vote_matrix, np.array([row.uses for row in pattern_rows])
    )

    log_odds = np.log(reliabilities / (1 - reliabilities))
    classifier = SpanClassifier(
        reliabilities, log_odds, np.zeros(NUM_FEATURES), threshold
    )
    if pattern_rows:
        sampling_key = pmod(xxhash64("votes", "features"), lit(1 << 40)) * col(
            "different"
        ).cast("double")
        ordered = candidates.join(broadcast(patterns), "votes").orderBy(
            sampling_key, "votes", "features"
        )
        votes, features = map(
            np.array,
            zip(*ordered.select("votes", "features").limit(sample_rows).collect()),
        )
        _train(classifier, votes, features, compute_posteriors(votes, reliabilities))
    return classifier


def _train(
    classifier: SpanClassifier,
    votes: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Fit the classifier in place using gradient descent with per-weight step sizes.

    Each example is also included with its votes zeroed, to train the feature weights.
    """
    votes = np.vstack([votes, 0 * votes])
    features = np.vstack([features, features])
    targets = np.tile(targets, 2)
    feature_indices = features.ravel()
    features_per_span = features.shape[1]
    l2_penalty = 10.0
    initial_weights = classifier.vote_weights.copy()
    # Curvature is bounded by (occurrences of a weight) * (weights per span) / 4, so these steps never overshoot.
    curvature_factor = (features_per_span + votes.shape[1]) / 4
    feature_lr = 1 / (
        curvature_factor * np.bincount(feature_indices, minlength=NUM_FEATURES)
        + l2_penalty
    )
    vote_lr = 1 / (curvature_factor * np.count_nonzero(votes, axis=0) + l2_penalty)
    for _ in range(100):
        errors = classifier.probabilities(votes, features) - targets
        gradients = np.bincount(
            feature_indices, np.repeat(errors, features_per_span), NUM_FEATURES
        )
        classifier.feature_weights[:] -= feature_lr * (
            gradients + l2_penalty * classifier.feature_weights
        )
        classifier.vote_weights[:] -= vote_lr * (
            errors @ votes + l2_penalty * (classifier.vote_weights - initial_weights)
        )


def detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` of each PII span in the full text, sorted by start and kind.

    Offsets are in code points. Spans matching a strict pattern are marked ``certain`` and are always included. Null
    text yields an empty array.
    """
    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
    )
    return map_texts(text, classifier.find, return_type, _SLICE_BYTES)


def redact(text: Column, classifier: SpanClassifier) -> Column:
    """Replace each PII span, or run of overlapping spans, with a placeholder such as ``[EMAIL]``. Null stays null."""
    return coalesce(map_texts(text, classifier.redact, "string", _SLICE_BYTES), text)
