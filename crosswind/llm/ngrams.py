"""Columnar integer encoding and sharding of word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from crosswind.llm import varints
from crosswind.llm.batches import (
    to_utf8_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_text_batches,
)
from crosswind.llm.words import combine_hashes, mix64, tokenize_whitespace

BOUNDARY = 0
BLOCK_BYTES = 4 << 20

_SIGN_BIT = np.int64(-1 << 63)


def tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each word is encoded as a negative hash, and a boundary
    token is appended to each text.
    """
    tokens, lengths = [], []
    for chunk in split_text_batches([batch]):
        words = tokenize_whitespace(*to_utf8_buffer(pc.ascii_lower(chunk["text"])))
        tokens.append(
            np.insert(words.hashes | _SIGN_BIT, np.cumsum(words.per_text), BOUNDARY)
        )
        lengths.append(words.per_text + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def pad_with_boundaries(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` boundaries to each text. Return the padded array and the input tokens' positions in it."""
    positions = np.arange(len(tokens)) + (lengths_to_segment_ids(lengths) + 1) * (
        order - 1
    )
    padded = np.full(positions[-1] + 1, BOUNDARY)
    padded[positions] = tokens
    return padded, positions


def distinct(columns: list[np.ndarray] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in order of first appearance, and the inverse indices that reconstruct the input."""
    inverse, keys = pd.factorize(combine_hashes(columns))
    grams = np.empty((len(columns), len(keys)), np.int64)
    for target, column in zip(grams, columns):
        target[inverse] = column
    return grams, inverse


def sum_ngram_counts(
    columns: list[np.ndarray] | np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the distinct n-grams with their total counts as an additional column."""
    grams, inverse = distinct(columns)
    return np.vstack([grams, np.bincount(inverse, counts).astype(np.int64)])


def lookup_ngrams(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Return the value columns of ``table`` for each n-gram, or zeros if the n-gram is missing."""
    indices = pd.Index(combine_hashes(table[: len(grams)])).get_indexer(
        combine_hashes(grams)
    )
    return np.pad(table[len(grams) :], [(0, 0), (0, 1)]).take(indices, axis=1)


@dataclass(frozen=True)
class Lexicon:
    """A size-limited vocabulary of the most frequent tokens, boundary token first, that is broadcast to all tasks.

    Tokens in the lexicon are encoded by rank, which packs into a short varint; all others keep their hash.
    """

    hashes: np.ndarray
    counts: np.ndarray
    shards: int
    tokens_per_share: int

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    def shorten(self, tokens: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(tokens)
        return np.where(ranks >= 0, ranks, tokens)

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        """Shard n-grams by their second-to-last word, co-locating contexts with successors and n-grams with suffixes.

        To limit skew, hot keys are salted with the last word: the more frequent the key, the more shards it spans.
        """
        if len(grams) == 1:
            return mix64(grams[0]) % self.shards
        shard_key, last_word = grams[-2:]
        n_salts = (
            np.where(
                shard_key >= 0,
                self.counts.take(shard_key, mode="clip") // self.tokens_per_share,
                0,
            )
            + 1
        )
        return ((mix64(shard_key) >> 1) + mix64(last_word) % n_salts) % self.shards

    def shard_order(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the n-grams by shard, and the sorted shard ids."""
        shard_ids = self.shard_of(grams).astype(np.min_scalar_type(self.shards))
        sort_indices = np.argsort(shard_ids, kind="stable")
        return sort_indices, shard_ids[sort_indices]

    def deal(self, table: np.ndarray, length: int) -> pa.RecordBatch:
        """Partition a table by the n-grams in its first ``length`` columns and return one packed row per ``shard``."""
        sort_indices, shard_ids = self.shard_order(table[:length])
        unique_ids, sizes = np.unique(shard_ids, return_counts=True)
        packed = varints.pack(
            table.take(sort_indices, axis=1), lengths_to_offsets(sizes)
        )
        return pa.record_batch(
            {
                "shard": unique_ids.astype(np.int64),
                "length": np.full(len(unique_ids), length),
                "packed": packed,
            }
        )
