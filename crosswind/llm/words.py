"""Vectorized word tokenization that represents each word as a 64-bit hash."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crosswind.llm.batches import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 15
# Kana and CJK unified ideographs, which are written without spaces.
_CJK_RANGE = (0x3040, 0x9FFF)


class Words(NamedTuple):
    """The words in a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def combine_hashes(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine equal-length arrays of 64-bit integers into one order-sensitive hash per position."""
    combined = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        combined = mix64(combined + column + 1)
    return combined


def sliding_windows(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return ``window_size`` arrays, where array i holds element i of every sliding window."""
    num_windows = max(len(values) - window_size + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(window_size)]


def tokenize_whitespace(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split bytes into words on ASCII whitespace, without normalization."""
    return _hash_words(data, *word_bounds(is_non_whitespace(data), offsets))


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split NFKC-normalized, lowercased texts into alphanumeric runs. Each kana or CJK ideograph is its own word."""
    normalized = [
        unicodedata.normalize("NFKC", text or "") for text in texts.to_pylist()
    ]
    code_points = _case_fold_table().take(
        np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32), mode="clip"
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
    cjk_indices = np.flatnonzero(
        (code_points >= _CJK_RANGE[0]) & (code_points <= _CJK_RANGE[1])
    )
    return _hash_words(
        code_points,
        *word_bounds(
            code_points > 0, offsets, np.concatenate([cjk_indices, cjk_indices + 1])
        ),
    )


def word_bounds(
    in_word: np.ndarray, offsets: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of runs of true values, split at ``offsets`` and ``breaks``."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    if breaks is not None:
        continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def _hash_words(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_counts: np.ndarray
) -> Words:
    """Hash words in chunks to limit the memory overhead on very long texts."""
    hashes = np.empty(len(starts), np.uint64)
    for first, stop in pairwise(
        np.unique(
            np.searchsorted(
                starts, np.arange(0, len(symbols) + _CHUNK_SIZE, _CHUNK_SIZE)
            )
        )
    ):
        offset, chunk = starts[first], slice(first, stop)
        hashes[chunk] = _polynomial_hashes(
            symbols[offset : ends[stop - 1]],
            starts[chunk] - offset,
            ends[chunk] - offset,
        )
    return Words(mix64(mix64(hashes) + (ends - starts)), starts, ends, word_counts)


def _polynomial_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each word's polynomial hash from the difference of two prefix sums."""
    powers, inverses = (
        _default_hash_powers()
        if len(symbols) <= 2 * _CHUNK_SIZE
        else _hash_powers(len(symbols))
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.multiply(symbols, powers[: len(symbols)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def _hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


@cache
def _default_hash_powers() -> list[np.ndarray]:
    return _hash_powers(2 * _CHUNK_SIZE)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table mapping Basic Multilingual Plane alphanumerics to lowercase and everything else to zero."""
    characters = map(chr, range(0x10000))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalnum() else 0
            for character in characters
        ],
        np.uint16,
    )
