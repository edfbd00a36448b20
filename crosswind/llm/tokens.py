"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Token sequences are represented in Spark as binary values of little-endian unsigned 32-bit ids.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosswind.llm.batches import to_binary_array, to_utf8_buffer, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 4 << 20

_FRAGMENTS_PER_CALL = 4096
_PROBE_TEXT = "It's  a test,\n\n of 12.5 Café words...  ok?! \t(yes) end. \n"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _byte_mask(b"!#$%&*,.:;?")
_DELIMITERS = _byte_mask(b" \n") | _PUNCTUATION
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = _byte_mask(bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2]))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors, so that it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer wrapper that produces the same ids several times faster by caching each distinct word's encoding.

    Texts are split where whitespace or punctuation follows a word, which word-splitting tokenizers never merge across.
    If this splitting changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    ``remembered_words`` is the cache capacity.
    """

    def __init__(self, definition: str, remembered_words: int = 800_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._capacity = remembered_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_words = self._encode_by_words(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and their offsets. Nulls count as empty."""
        encoded = (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts.fill_null(""))
        )
        pa.default_memory_pool().release_unused()
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
        return ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], self._ids.type)]
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL].to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(texts)
        word_offsets = _split_offsets(data, offsets)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_whole(
                    dict_encoded.dictionary[num_cached:].cast(pa.string())
                ),
            ]
        )
        ids_by_word = ids.take(dict_encoded.indices[num_cached:])
        # Frequent words tend to appear early, so a full cache shrinks to half capacity by evicting the newest entries.
        cache_size = len(ids) if len(ids) <= self._capacity else self._capacity // 2
        self._words, self._ids = dict_encoded.dictionary[:cache_size], ids[:cache_size]
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets)),
            ids_by_word.values,
        )


def _split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace after non-whitespace, and punctuation after a letter."""
    positions = np.flatnonzero(_DELIMITERS[data])
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    after_space = (prev_byte <= 0x20) | (
        (prev_byte >= 0x80) & _MULTIBYTE_SPACE_BYTES[second_prev_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        _PUNCTUATION[data[positions]], _LETTERS[prev_byte], ~after_space
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
