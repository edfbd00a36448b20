"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows, the network classifies every byte, and the per-byte probabilities are
averaged over the text. Training uses a bounded sample; inference is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    lit,
    nullif,
    pmod,
    substring,
    xxhash64,
)

from crosswind.llm import gru
from crosswind.llm.batches import (
    to_utf8_buffer,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 64

_EXCERPT_BYTES = 16 * WINDOW_BYTES
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 48
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: gru.Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, or all zeros for an empty text."""
        data, offsets = to_utf8_buffer(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_indices = lengths_to_segment_ids(window_counts)
        remaining = (
            lengths[text_indices]
            - (
                np.arange(len(text_indices))
                - lengths_to_offsets(window_counts)[text_indices]
            )
            * WINDOW_BYTES
        )
        valid_mask = np.arange(WINDOW_BYTES) < remaining[:, None]
        windows = np.full(valid_mask.shape, gru.PADDING, np.int16)
        windows[valid_mask] = data

        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            position_probs = gru.predict_position_probabilities(
                self.weights, windows[batch].T
            )
            np.add.at(
                totals,
                text_indices[batch],
                (position_probs * valid_mask[batch].T[:, None]).sum(axis=0).T,
            )
        return totals / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = self.probabilities(texts.filter(has_letter))
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(0, 1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    labeled_docs: DataFrame,
    sample_rows: int = 16_000,
    hidden_size: int = 16,
    steps: int = 240,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` using a sample of at most ``sample_rows`` rows, stratified evenly by language.

    One excerpt is taken from each sampled row at a random offset, which also bounds the sample size in bytes. Rows
    with no language or no text are skipped, and the rest are deduplicated. If no rows remain, the model has no
    languages.
    """
    excerpts: dict[str, list[bytes]] = {}
    for row in _sample_excerpts(labeled_docs, sample_rows, seed).collect():
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    languages = tuple(sorted(excerpts))
    rng = np.random.default_rng(seed)
    weights = gru.initialize_weights(hidden_size, len(languages), rng)
    if len(languages) > 1:
        excerpts_by_class = [excerpts[language] for language in languages]
        gru.train(
            weights,
            [_sample_training_batch(excerpts_by_class, rng) for _ in range(steps)],
        )
    return LanguageModel(languages, weights)


def _sample_excerpts(labeled_docs: DataFrame, sample_rows: int, seed: int) -> DataFrame:
    df = labeled_docs.select(
        col("lang").cast("string"),
        col("text").cast("string").cast("binary").alias("text"),
    )
    df = df.filter(col("lang").isNotNull() & (F.length("text") > 0))
    df = df.withColumn("draw", pmod(xxhash64("text", lit(seed)), lit(1 << 52)))
    lang_counts = (
        df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    cutoffs = [
        (lang, (1 << 52) * sample_rows / len(lang_counts) / max(count, 1))
        for lang, count in lang_counts
    ]
    cutoff = create_map(
        *(lit(value) for pair in cutoffs or [("", 0.0)] for value in pair)
    )[col("lang")]
    offset = pmod("draw", greatest(F.length("text") - _EXCERPT_BYTES + 1, lit(1))).cast(
        "int"
    )
    sampled = df.filter(col("draw") < cutoff)
    excerpts = sampled.select(
        "draw", "lang", substring("text", offset + 1, _EXCERPT_BYTES).alias("excerpt")
    )
    return excerpts.distinct().orderBy("draw", "lang").limit(sample_rows)


def _sample_training_batch(
    excerpts_by_class: list[list[bytes]], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample windows from random languages. Every fourth is truncated to mimic the final window of a text."""
    labels = rng.integers(
        len(excerpts_by_class),
        size=max(_TRAINING_BATCH_SIZE, 2 * len(excerpts_by_class)),
    )
    windows = np.full((WINDOW_BYTES, len(labels)), gru.PADDING, np.int16)
    for i, (label, (excerpt_frac, offset_frac, length_frac)) in enumerate(
        zip(labels, rng.random((len(labels), 3)))
    ):
        excerpt = excerpts_by_class[label][
            int(excerpt_frac * len(excerpts_by_class[label]))
        ]
        length = min(
            len(excerpt), WINDOW_BYTES if i % 4 else 1 + int(length_frac * WINDOW_BYTES)
        )
        windows[:length, i] = np.frombuffer(
            excerpt, np.uint8, length, int(offset_frac * (len(excerpt) - length + 1))
        )
    return windows, labels


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the most likely language of the full text (``lang_pred``) and its probability (``score``).

    The result is ``und`` with score 0 if the text is null or contains no letters, or if the model has no languages.
    Ties are broken in favor of the language that sorts first.
    """
    return map_texts(text, model.predict, "struct<lang_pred: string, score: double>")


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.35
) -> DataFrame:
    """Return the rows, unchanged, whose text is in a known language with probability at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those that are null or contain no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    return docs.filter(
        nullif(predict_language(col("text"), model)["score"], lit(0.0)) >= min_score
    )
