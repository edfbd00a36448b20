"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is a TF-IDF vector over hashed words and word-shape features (character classes, length, repetition). The
latent space comes from a truncated SVD of a size-limited labelled sample. The sample's vectors are broadcast, and
documents are compared against all of them in blocks, so scoring needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, size, xxhash64

from crosswind.llm import tables
from crosswind.llm.batches import (
    to_utf8_buffer,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_text_batches,
)
from crosswind.llm.words import combine_hashes, tokenize_whitespace

WORD_TERMS, FORM_TERMS = 2048, 1024
NUM_TERMS = WORD_TERMS + FORM_TERMS

_BLOCK_ROWS = 256
_LENGTH_BUCKET_BOUNDS = (2, 6, 16)
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_KIND_BITS = sum(
    np.isin(np.arange(256), list(chars.encode())).astype(np.uint8) << bit
    for bit, chars in enumerate(_CHARACTER_KINDS)
)


def _count_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a term-count matrix for each block of texts, with one row per text."""
    for block_start in range(0, len(texts), _BLOCK_ROWS):
        data, offsets = to_utf8_buffer(texts[block_start : block_start + _BLOCK_ROWS])
        words = tokenize_whitespace(data, offsets)
        row_ids = lengths_to_segment_ids(words.per_text)
        prev_hashes = np.where(
            np.diff(row_ids, prepend=-1) == 0, np.roll(words.hashes, 1), 0
        )
        shape_ids = (
            np.bitwise_or.reduceat(_KIND_BITS[data], words.starts)
            + 64
            * np.searchsorted(_LENGTH_BUCKET_BOUNDS, words.ends - words.starts, "right")
            + 256 * (words.hashes == prev_hashes)
            + 512
            * pd.Index(
                combine_hashes([row_ids, prev_hashes, words.hashes])
            ).duplicated()
        )
        flat_indices = np.concatenate(
            [
                row_ids * NUM_TERMS + words.hashes % WORD_TERMS,
                row_ids * NUM_TERMS + WORD_TERMS + shape_ids,
            ]
        )
        yield np.bincount(
            flat_indices, minlength=len(words.per_text) * NUM_TERMS
        ).reshape(-1, NUM_TERMS).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF vectors, normalizing word and word-shape features separately to give them equal weight."""
    return np.hstack(
        [
            _l2_normalize(features)
            for features in np.hsplit(np.sqrt(counts) * idf, [WORD_TERMS])
        ]
    )


@dataclass(frozen=True)
class NeighbourModel:
    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _l2_normalize(
            _compute_tfidf(counts, self.rarity).astype(np.float64) @ self.basis
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of the k nearest neighbours, including ties, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None] - 1e-9,
            1e-9,
        )
        similarities[similarities < min_similarity] = 0
        totals = similarities.sum(axis=1)
        return np.divide(
            similarities @ self.labels,
            totals,
            out=np.full(len(totals), self.labels.mean()),
            where=totals > 0,
        )

    def score(self, texts: pa.Array) -> pa.Array:
        scores = [
            self.vote(self.embed(counts)) * counts.any(axis=1)
            for counts in _count_terms(texts)
        ]
        return pa.array(np.concatenate(scores).clip(0, 1))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in split_text_batches(batches):
            for counts in _count_terms(batch["text"]):
                doc_freqs += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "n": doc_freqs})

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_doc_freqs, "term bigint, n bigint"
    )
    totals = np.zeros(NUM_TERMS + 1)
    for term, doc_freq in partial_counts.groupBy("term").sum("n").collect():
        totals[term] = doc_freq
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _count_terms_sparse(texts: pa.Array) -> pa.Array:
    blocks = []
    for counts in _count_terms(texts):
        rows, terms = np.nonzero(counts)
        entries = pa.StructArray.from_arrays(
            [terms.astype(np.int16), counts[rows, terms]], ["term", "n"]
        )
        blocks.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.count_nonzero(counts, axis=1)), entries
            )
        )
    return pa.concat_arrays(blocks)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term counts and labels for up to ``sample_rows`` documents, sampled by id before any text is read."""
    texts = docs.select(tables.doc_id(), "text")
    doc_labels = (
        labels.groupBy(tables.doc_id())
        .agg(avg(col("quality").cast("double")).alias("label"))
        .dropna()
    )
    doc_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", xxhash64("doc_id", lit(seed))
    )
    sampled_docs = tables.materialize_table(
        texts.join(
            broadcast(doc_labels.orderBy("draw").limit(sample_rows)), "doc_id"
        ).distinct()
    )
    terms = map_texts(
        col("text"), _count_terms_sparse, "array<struct<term: smallint, n: float>>"
    )
    features = sampled_docs.select(
        "draw", xxhash64("text").alias("text_hash"), "label", terms.alias("terms")
    )
    sample = (
        features.where(size("terms") > 0)
        .orderBy("draw", "text_hash")
        .limit(sample_rows)
        .toArrow()
    )

    entries = sample["terms"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    counts = np.zeros((len(sample), NUM_TERMS), np.float32)
    counts[lengths_to_segment_ids(entries.value_lengths().to_numpy()), columns] = values
    return counts, sample["label"].to_numpy()


def _compute_singular_vectors(matrix: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al., 2011)."""
    subspace = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], rank + 10), np.float32
    )
    for _ in range(3):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    components = np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:rank]
    return (subspace @ components.T).astype(np.float64)


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    rank: int = 48,
    neighbours: int = 15,
    seed: int = 0,
) -> NeighbourModel:
    """Fit a k-NN model on up to ``sample_rows`` documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    IDF is computed over all documents. Multiple labels for the same id are averaged. The sample is deduplicated and
    excludes null ids, null labels and texts without words. Other columns are ignored.
    """
    idf = _compute_idf(docs)
    matrix, sample_labels = _sample_labelled_documents(docs, labels, sample_rows, seed)
    blocks = np.array_split(matrix, len(matrix) // _BLOCK_ROWS + 1)
    for block in blocks:
        block[:] = _compute_tfidf(block, idf)
    basis = _compute_singular_vectors(matrix, rank, seed)
    return NeighbourModel(
        idf,
        basis,
        np.vstack([_l2_normalize(block @ basis) for block in blocks]),
        sample_labels,
        neighbours,
    )


def predict_quality(text: Column, model: NeighbourModel) -> Column:
    """Estimate the probability that a text as a whole has quality label 1.

    Null texts and texts without words score 0. A text with no similar training example gets the mean training label,
    or 0.5 if the training set is empty.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(text, lambda texts: broadcast_model.value.score(texts), "double")
