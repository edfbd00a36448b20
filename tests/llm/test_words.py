import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswind.llm import varints
from crosswind.llm.batches import to_utf8_buffer, split_text_batches
from crosswind.llm.words import tokenize_normalized, tokenize_whitespace
from tests.llm.corpus import prose, words_of

TEXTS = st.lists(
    st.none() | st.text("abAB éÉ\n\t\x0b\x00\x1c\u00a0.1日😀", max_size=12),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(deadline=None, database=None)


def assert_same_words(actual, expected):
    expected_words = [word for words in expected for word in words]
    assert list(actual.per_text) == list(map(len, expected))
    assert (
        len(set(zip(actual.hashes, expected_words)))
        == len(set(expected_words))
        == len(set(actual.hashes))
    )


@hypothesis_settings
@given(TEXTS)
def test_tokenize_whitespace_hashes_match_iff_words_match(texts):
    actual = tokenize_whitespace(
        *to_utf8_buffer(pa.array(["skipped", *texts], pa.string())[1:])
    )
    assert_same_words(actual, [words_of(text, lower=False) for text in texts])


@hypothesis_settings
@given(TEXTS)
def test_tokenize_normalized_ignores_case_and_punctuation(texts):
    expected = [re.findall(r"日|[abé1]+", (text or "").lower()) for text in texts]
    assert_same_words(tokenize_normalized(pa.array(texts, pa.string())), expected)


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))),
    st.data(),
)
def test_varints_round_trip(rows, data):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    offsets = np.array([0, data.draw(st.integers(0, len(rows))), len(rows)])
    unpacked, unpacked_offsets = varints.unpack(varints.pack(columns, offsets), 2)
    assert np.array_equal(unpacked, columns) and np.array_equal(
        unpacked_offsets, offsets
    )


def test_word_hash_is_independent_of_position_in_long_text():
    texts = [
        f"{prose(1, 40_000)} {'x' * 100_000}",
        " " * 100_000,
        f"{'x' * 100_000} {'x' * 99_999}y {prose(2)}",
    ]
    assert_same_words(
        tokenize_whitespace(*to_utf8_buffer(pa.array(texts))),
        list(map(words_of, texts)),
    )


def test_limits_batch_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", None, "cd", "e", "very long", "f"]})
    assert [chunk["text"].to_pylist() for chunk in split_text_batches([batch], 4)] == [
        ["ab", None, "cd"],
        ["e"],
        ["very long"],
        ["f"],
    ]
