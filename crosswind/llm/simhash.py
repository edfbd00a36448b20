"""Near-duplicate detection using SimHash (Charikar, 2002) and an index of single-wildcard variants.

If two 64-bit fingerprints are within Hamming distance 3, one of their halves differs in at most one bit. Each half is
therefore indexed 32 times, with a different bit masked each time, and fingerprints that share a variant are compared.

Connectivity is exact and group sizes per task are bounded. Fingerprints are deduplicated first. Oversized buckets are
re-indexed the same way on the unused bits, and large buckets emit only spanning edges instead of all pairs. Joins on
bucket, cluster or fingerprint salt their skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crosswind.llm import tables
from crosswind.llm.batches import (
    to_utf8_buffer,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from crosswind.llm.words import is_non_whitespace, word_bounds
from crosswind.operators.components import connected_components
from crosswind.operators.skew import ROWS_PER_SALT_BUCKET, spread_join

HASH_SEED = 42
MAX_DISTANCE = 3

# After the third split, 53 bits are fixed, so at most 2048 distinct fingerprints can share a bucket.
_SEGMENT_BITS = (32, 16, 8)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_BUCKET_KEY = ["mask", "bits"]
_EDGE_SCHEMA = "node bigint, root bigint"


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text: a bit is set if it is set in over half the XXH64 hashes of its word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts without words have fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    in_word = is_non_whitespace(data)
    starts, ends, n_words = word_bounds(in_word, offsets)
    # Normalize to exactly one space after each word so that every shingle is a contiguous slice.
    normalized = np.insert(data[in_word], np.cumsum(ends - starts), ord(" ")).tobytes()
    word_offsets = lengths_to_offsets(ends - starts + 1)

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = lengths_to_segment_ids(n_shingles)
    shingle_offsets = lengths_to_offsets(n_shingles)
    first_words = (
        np.arange(len(text_ids))
        + (lengths_to_offsets(n_words) - shingle_offsets)[text_ids]
    )
    shingle_ends = (
        word_offsets[first_words + np.minimum(n_words, shingle_words)[text_ids]] - 1
    )
    shingles = map(
        normalized.__getitem__,
        map(slice, word_offsets[first_words].data, shingle_ends.data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_ids)
    )

    # A histogram of byte values gives the votes for all eight bits at once.
    bin_ids = (text_ids * 256 + byte for byte in hashes.view(np.uint8).reshape(-1, 8).T)
    histograms = (np.bincount(bins, minlength=len(texts) * 256) for bins in bin_ids)
    votes = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in histograms]
    )
    return pa.array(
        np.packbits(2 * votes > n_shingles[:, None], bitorder="little").view("<i8")
    )


def _masked_variants(df: DataFrame, width: int) -> DataFrame:
    """Split the ``2 * width`` bits starting at ``rest`` into two segments and emit one variant per masked bit."""
    df = df.withColumn("wildcard", explode(sequence(lit(0), lit(2 * width - 1))))
    shift = when(col("wildcard") < width, 0).otherwise(width)
    segment_mask = call_function(
        "shiftleft", lit((1 << width) - 1).cast("bigint"), col("rest") + shift
    )
    wildcard_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("rest") + col("wildcard")
    )
    mask = col("mask").bitwiseOR(segment_mask.bitwiseXOR(wildcard_bit))
    bits = mask.bitwiseAND(col("fingerprint"))
    next_offset = col("rest") + width - shift
    return df.select(
        "fingerprint", mask.alias("mask"), bits.alias("bits"), next_offset.alias("rest")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_self_join_size: int = 8,
    max_bucket: int = 2048,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return edges between distinct fingerprints that yield the same components as all near-duplicate pairs.

    Each edge points from ``node`` to a smaller ``root``. Buckets of up to ``max_self_join_size`` members are
    self-joined, those of up to ``max_bucket`` are reduced to spanning trees, and larger ones are split further. These
    thresholds affect the query plan but never the components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"two segments with one wildcard cover distances from 0 to {MAX_DISTANCE}"
        )
    edge_dfs = []
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("mask"), lit(0).alias("rest")
    )
    for width in _SEGMENT_BITS:
        variants = _masked_variants(pending, width)
        sizes = tables.materialize_table(
            variants.groupBy(_BUCKET_KEY)
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        # The number of multi-member buckets grows with the corpus, so always use a sort-merge join.
        candidates = tables.materialize_table(
            spread_join(
                variants,
                sizes.hint("merge"),
                _BUCKET_KEY,
                "inner",
                sizes,
                rows_per_lane,
            )
        )
        within_limit = (col("size") <= max_bucket) | lit(width == _SEGMENT_BITS[-1])
        edge_dfs.append(
            _self_join_buckets(
                candidates.filter(within_limit & (col("size") <= max_self_join_size)),
                max_distance,
            )
        )
        edge_dfs.append(
            _bucket_spanning_edges(
                candidates.filter(within_limit & (col("size") > max_self_join_size)),
                max_distance,
            )
        )
        pending = candidates.filter(~within_limit)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, edge_dfs).distinct()


def _self_join_buckets(variants: DataFrame, max_distance: int) -> DataFrame:
    nodes, roots = (
        variants.select(*_BUCKET_KEY, col("fingerprint").alias(name))
        for name in ("node", "root")
    )
    is_match = bit_count(col("node").bitwiseXOR(col("root"))) <= max_distance
    return (
        nodes.join(roots, _BUCKET_KEY)
        .filter((col("node") > col("root")) & is_match)
        .select("node", "root")
    )


def _bucket_spanning_edges(variants: DataFrame, max_distance: int) -> DataFrame:
    def build_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in batch["members"]:
                members = bucket.values.to_numpy()
                unsigned = members.view(np.uint64)
                adjacency = np.triu(
                    np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1
                )
                if adjacency.any():
                    yield _contract_to_stars(members[np.array(np.nonzero(adjacency))])

    buckets = variants.groupBy(_BUCKET_KEY).agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.select("members").mapInArrow(build_spanning_edges, _EDGE_SCHEMA)


def _contract_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x N array of edges to one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def find_component_roots(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges are first hash-partitioned and contracted locally, which saves iterations of the distributed algorithm.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _contract_to_stars(
                    np.stack(
                        [partition["node"].to_numpy(), partition["root"].to_numpy()]
                    )
                )
            ]
        )

    edges = tables.materialize_table(edges)
    num_partitions = max(1, -(-edges.count() // links_per_task))
    contracted = edges.groupBy(
        pmod(xxhash64("node", "root"), lit(num_partitions))
    ).applyInArrow(contract_partition, _EDGE_SCHEMA)
    return connected_components(
        contracted.distinct().withColumn("graph", lit(0)), "graph"
    ).drop("graph")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    ``key`` is the row's ``document_key`` and ``leader`` is the key of the cluster's representative. Null and empty
    texts have fingerprint zero and are clustered like any other. Duplicate rows are preserved, and sharing an id does
    not connect rows. A row with a null id is the representative only if all ids in its cluster are null. Other columns
    are ignored. ``rows_per_lane`` is the target number of rows per salt bucket; it does not affect the result.
    """
    fingerprint = simhash_fingerprint(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = tables.materialize_table(
        docs.select(tables.document_key(docs).alias("key"), fingerprint)
    )
    sort_key = struct(col("key.doc_id").isNull().alias("anonymous"), "key")
    size = count("*").alias("size")
    distinct = tables.materialize_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), size
        )
    )

    # Repartition explicitly: each fingerprint explodes into 64 rows, which the stored table's size does not reflect.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roots = find_component_roots(
        find_near_duplicate_edges(
            distinct.repartition(num_partitions, "fingerprint"),
            max_distance,
            rows_per_lane=rows_per_lane,
        )
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    salted_join = partial(spread_join, rows_per_lane=rows_per_lane)
    assignments = salted_join(
        with_roots.select("fingerprint", "root"),
        representatives,
        ["root"],
        sizes=roots.groupBy("root").agg(size),
    )
    clusters = salted_join(
        doc_fingerprints, assignments.drop("root"), ["fingerprint"], sizes=distinct
    )
    return clusters.select(
        "key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "key",
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate cluster, choosing one with the smallest id."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    key_counts = clusters.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = tables.materialize_table(
        key_counts.filter(~col("leads") | (col("count") > 1))
    )
    unique_docs = tables.filter_by_keys(docs, duplicate_keys, "anti")
    duplicated_representatives = duplicate_keys.filter("leads")
    if duplicated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        tables.filter_by_keys(docs, duplicated_representatives, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
