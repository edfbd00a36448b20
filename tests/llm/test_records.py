import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from crosswind.llm import queries, records
from crosswind.llm.tokens import vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, stored_rows

ROWS = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id, 9)) for doc_id in range(90, 20, -1))]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.RECORD_VOCABULARY)


@pytest.fixture
def dataset(spark, vocabulary, tmp_path):
    records.write_records(
        documents(spark, ROWS),
        str(tmp_path / "token ids"),
        vocabulary,
        1,
        shard_bytes=3000,
    )
    return tmp_path / "token ids"


def encode_rows(vocabulary, rows):
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, np.array([*encoding.ids, 1], "<u4").tobytes())
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def test_record_layout_is_length_checksum_payload_checksum():
    def masked_crc32(data):
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)

    payload = b"\1" + struct.pack("<q", -3) + b"\2" + struct.pack("<2H", 5, 65535)
    length = struct.pack("<Q", len(payload))
    assert records.encode_record(
        -3, np.array([5, 65535], "<u2")
    ) == length + masked_crc32(length) + payload + masked_crc32(payload)


def test_detects_truncation_and_bit_flip_at_every_offset():
    encoded = records.encode_record(None, np.array([70_000, 1], "<u4"))
    assert records.decode_record(encoded)[0] is None and list(
        records.decode_record(encoded)[1]
    ) == [70_000, 1]
    for offset in range(len(encoded)):
        for corrupted in (
            encoded[:offset],
            encoded[:offset] + bytes([encoded[offset] ^ 1]) + encoded[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.decode_record(corrupted)


def test_edge_case_rows_round_trip_in_id_or_shuffled_order(spark, vocabulary, dataset):
    (dataset / "shard-lost.records").write_text(
        "made-up remains of an attempt that did not finish"
    )
    actual = records.read_records(spark, str(dataset)).collect()

    assert len(list(dataset.glob("*.index"))) > 2
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in actual) == sort_rows(
        encode_rows(vocabulary, ROWS)
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    shuffled, shuffled_again = (
        records.read_records(spark, str(dataset), shuffle_seed=4).collect()
        for _ in range(2)
    )
    assert (
        shuffled
        == shuffled_again
        != actual
        == sorted(shuffled, key=lambda row: row.start)
    )


def test_raises_on_overwrite_and_on_corrupt_shard(spark, vocabulary, dataset):
    with pytest.raises(FileExistsError):
        records.write_records(documents(spark, []), str(dataset), vocabulary, 1)
    shard = next(dataset.glob("*.records"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(dataset)).collect()


def test_empty_input_produces_empty_dataset(spark, vocabulary, tmp_path):
    records.write_records(documents(spark, []), str(tmp_path / "empty"), vocabulary, 1)
    assert records.read_records(spark, str(tmp_path / "empty")).isEmpty()


def test_sample_round_trips_exactly(spark, sample_dir, vocabulary):
    expected, start = [], 0
    for doc_id, ids in encode_rows(
        vocabulary, sorted(stored_rows(sample_dir, "documents", "doc_id", "text"))
    ):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert collect_sorted_rows(queries.token_records(spark, sample_dir)) == expected


def test_resolves_hadoop_s3a_uri_to_s3_filesystem():
    # The bucket is fictitious. Specifying the region in the URI avoids a network request.
    filesystem, path = records._resolve_arrow_filesystem(
        "s3a://made-up-bucket/tokens?region=eu-west-1"
    )
    assert (filesystem.type_name, path) == ("s3", "made-up-bucket/tokens")
