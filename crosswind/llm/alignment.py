"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1

_PAIRS_PER_BATCH = 256


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max()), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return matrix


def _align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    # Each cell is encoded as score * scale + start, so taking the maximum also tracks the alignment's start position.
    scale = passages.shape[1] + 1
    initial_row = np.arange(scale, dtype=np.int32)
    gap_penalties = initial_row * GAP * scale
    row = np.tile(initial_row, (len(passages), 1))
    best = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None],
            np.int32(MATCH * scale),
            np.int32(MISMATCH * scale),
        )
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # The gap penalty for skipping passage words is linear, so the rest of the recurrence is a running maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // scale).argmax(axis=1)
    return np.stack([*np.divmod(best[np.arange(len(best)), ends], scale), ends])


def smith_waterman(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Return the best ``score`` per pair of word hash lists, with its ``start`` and exclusive ``end`` in the passage.

    Ties are broken by the earliest end, then by the shortest alignment.
    """
    batches = [
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(items), _PAIRS_PER_BATCH)
    ]
    alignments = np.hstack(
        [
            _align(
                _pad_sequences(items[batch], -1), _pad_sequences(passages[batch], -2)
            )
            for batch in batches
        ]
    )
    return pa.StructArray.from_arrays(list(alignments), ["score", "start", "end"])
