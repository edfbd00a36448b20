import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crosswind.llm import packing, queries
from crosswind.llm.tokens import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.PACKING_VOCABULARY)


def expected_pieces(vocabulary, rows, capacity):
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_first_fit_tournament_tree_matches_linear_scan():
    rng = random.Random(0)
    for count in (0, 1, 2, 3, 200):
        sizes, bins, expected = (
            [rng.randint(1, 50) for _ in range(count)],
            [0] * count,
            [],
        )
        for size in sizes:
            bin_index = next(i for i, used in enumerate(bins) if used + size <= 50)
            expected.append((bin_index, bins[bin_index]))
            bins[bin_index] += size
        assert packing.first_fit(sizes, 50) == expected
    with pytest.raises(ValueError):
        packing.first_fit([51], 50)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), *[(21, prose(21, 5))] * 60]
    packed_df = packing.pack_documents(
        documents(spark, rows), vocabulary, 0, capacity=64, group_size=16
    )
    pieces = packed_df.collect()
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected_pieces(vocabulary, rows, 64))

    lengths = sequence_lengths(pieces)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 9, capacity=64).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence_id, length in lengths.items():
        padding = [] if length.bit_count() == 1 else [9] * (64 - length)
        assert (
            length <= 64
            and list(np.frombuffer(sequences[sequence_id].ids, "<u4")[length:])
            == padding
        )


def test_empty_input_produces_no_pieces(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary, 0).isEmpty()


def test_packs_sample_with_low_padding_overhead(spark, sample_dir, vocabulary):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(
        vocabulary, stored_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    ]
    assert sorted(actual) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    lengths = list(sequence_lengths(pieces).values())
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024
