import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from crosswind.llm import queries, simhash, tables
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    stored_rows,
    words_of,
)


def bit_by_bit(text, length=3):
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_component_labels(fingerprints, labels, max_distance=3):
    values = np.array(list(map(signed, fingerprints))).view(np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        labels,
        propagated_labels := np.where(adjacency, labels, labels.max()).min(axis=1),
    ):
        labels = propagated_labels
    return labels.tolist()


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_bitwise_majority_vote(spark, length):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "A b"),
        (21, "a B c"),
        (22, "a b c d"),
        (23, "a a a a a b É"),
    ]
    actual_df = documents(spark, rows).select(
        "doc_id", simhash.simhash_fingerprint(col("text"), length)
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (doc_id, signed(bit_by_bit(text, length))) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 2048), (3, 12), (1, 2048)]
)
def test_components_match_brute_force_regardless_of_bucket_size(
    spark, max_distance, max_bucket
):
    rng = random.Random(0)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    chain = [0]
    centres = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 3))
    neighbours = [flip_bits(centre, rng.randint(1, 4)) for centre in centres]
    dense_clusters = [flip_bits(centres[0], rng.randint(1, 4)) for _ in range(60)]
    dense_clusters += [
        flip_bits(centres[1], rng.randint(1, 8), range(50, 64)) for _ in range(60)
    ]
    nodes = sorted(set(map(signed, chain + centres + neighbours + dense_clusters)))
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )

    edges_df = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, max_bucket=max_bucket
    )
    roots = dict(
        collect_sorted_rows(simhash.find_component_roots(edges_df, links_per_task=300))
    )

    assert [roots.get(node, node) for node in nodes] == reference_component_labels(
        nodes, nodes, max_distance
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    n_near_duplicate_pairs = 1024 * (10 + 45 + 120) // 2
    assert (
        simhash.find_near_duplicate_edges(
            spark.range(1024).toDF("fingerprint"), 3
        ).count()
        < n_near_duplicate_pairs / 10
    )


@pytest.mark.parametrize("broadcast_keys", [0, tables.MAX_BROADCAST_KEYS])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_keys)
    original = prose("original", 3000)
    near_duplicates = [
        (doc_id, original.upper() if doc_id % 2 else f"{original} and")
        for doc_id in range(30, 60)
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *near_duplicates,
            (None, original),
            EDGE_CASE_ROWS[6],
            (30, original),
        ],
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -5,
        1,
        4,
        5,
        6,
        8,
        8,
        9,
        30,
    ]


def test_salting_large_duplicate_groups_preserves_clusters(spark):
    original = prose("original", 400)
    near_duplicates = [
        (doc_id, f"{original} {prose(doc_id, 2)}") for doc_id in range(100, 160)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *near_duplicates, *[(30, original)] * 20])
    salted = collect_sorted_rows(
        simhash.cluster_near_duplicates(docs, rows_per_lane=3),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert salted == collect_sorted_rows(
        simhash.cluster_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert (
        len({fingerprint for _, fingerprint, component in salted if component == 30})
        > 3
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    ids, texts = zip(*sorted(stored_rows(sample_dir, "documents", "doc_id", "text")))
    fingerprints = list(map(bit_by_bit, texts))
    expected = list(
        zip(
            ids,
            [f"{value:016x}" for value in fingerprints],
            reference_component_labels(fingerprints, ids),
        )
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected
    assert any(doc_id != component for doc_id, _, component in expected)
