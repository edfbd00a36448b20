"""Detect exact and near-duplicate benchmark items in a corpus using n-gram seeding and local alignment.

Items are split into overlapping chunks, and word n-grams that are unlikely to occur by chance are selected as seeds.
Corpus passages are joined to chunks on a shared seed, and each candidate pair is scored by Smith-Waterman alignment.

Only a size-bounded Bloom filter is broadcast. It removes passages that cannot match before the join; a benchmark that
saturates the filter increases runtime but does not affect results. Identical passages are deduplicated and aligned
once, and the results are joined back to documents with a salted join to handle skew from very common passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    percent_rank,
    posexplode,
    product,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from crosswind.llm import tables
from crosswind.llm.alignment import MATCH, smith_waterman
from crosswind.llm.batches import lengths_to_offsets, split_text_batches
from crosswind.llm.words import tokenize_normalized, combine_hashes, sliding_windows
from crosswind.operators.skew import ROWS_PER_SALT_BUCKET, spread_join

CHUNK_WORDS = 64

# Context added on each side of a passage's seeds, large enough to fit a whole chunk with insertions.
_MARGIN_WORDS = CHUNK_WORDS * 3 // 2
# Smoothing term added to the corpus word count, so that words do not appear frequent just because the corpus is small.
_PRIOR_WORDS = 10_000
_MAX_FILTER_BITS = 1 << 27
_BLOOM_HASH_SHIFTS = (0, 18, 36)
_HASH_LIST_TYPE = pa.list_(pa.int64())


def _broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 16 MB from a single-column DataFrame of hashes."""
    hashes = hashes.toDF("hash")
    num_bits = min(_MAX_FILTER_BITS, 256 << hashes.count().bit_length())
    probes = array(
        *(
            shiftright("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("slot") % 64).cast("int")
    )
    bit_blocks = (
        hashes.select(explode(probes).alias("slot"))
        .groupBy(shiftright("slot", 6))
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bit_blocks[0].to_numpy()] = bit_blocks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _BLOOM_HASH_SHIFTS:
        slots = (hashes[indices] >> shift) & (64 * len(bitset) - 1)
        indices = indices[(bitset[slots >> 6] >> (slots & 63)) & 1 == 1]
    return indices


def _chunk_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Split items into chunks with 50% overlap, each with hashed ``words``, n-grams (``seeds``) and an ID (``part``)."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            ngrams = combine_hashes(sliding_windows(words.hashes, seed_words))
            offsets = lengths_to_offsets(words.per_text)
            row_indices, chunks, seeds = [], [], []
            for row_index in np.flatnonzero(words.per_text >= seed_words):
                length = min(words.per_text[row_index], CHUNK_WORDS)
                last_start = offsets[row_index + 1] - length
                for start in [
                    *range(offsets[row_index], last_start, CHUNK_WORDS // 2),
                    last_start,
                ]:
                    row_indices.append(row_index)
                    chunks.append(words.hashes[start : start + length])
                    seeds.append(ngrams[start : start + length - seed_words + 1])
            if row_indices:
                columns = [
                    batch["item_id"].take(row_indices),
                    pa.array(chunks, _HASH_LIST_TYPE),
                    pa.array(seeds, _HASH_LIST_TYPE),
                ]
                yield pa.record_batch(columns, ["item_id", "words", "seeds"])

    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    chunks = items.mapInArrow(
        chunk_batches,
        f"item_id {dict(items.dtypes)['item_id']}, words array<bigint>, seeds array<bigint>",
    )
    return chunks.withColumn("part", xxhash64("words"))


def _count_words(docs: DataFrame, word_filter: Broadcast) -> DataFrame:
    """Count corpus occurrences of each ``word`` that passes the Bloom filter. The null-word row holds the corpus total."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            hashes = tokenize_normalized(batch["text"]).hashes
            words, counts = np.unique(hashes, return_counts=True)
            hits = _probe_bloom_filter(words, word_filter.value)
            word_column = pa.concat_arrays(
                [pa.array(words[hits]), pa.nulls(1, pa.int64())]
            )
            yield pa.record_batch(
                {"word": word_column, "n": np.append(counts[hits], len(hashes))}
            )

    counts = docs.select(col("text").cast("string")).mapInArrow(
        count_batch_words, "word bigint, n bigint"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def select_rare_seeds(
    chunks: DataFrame, docs: DataFrame, seed_words: int, max_random_match_rate: float
) -> DataFrame:
    """Return (``part``, ``seed``) pairs with at most ``max_random_match_rate`` expected matches per corpus position.

    The rate is estimated from unigram frequencies, so an item's seeds stay rare even if the item is copied often.
    The rarest 25% of each chunk's n-grams are kept regardless of the threshold.
    """
    word_counts = tables.materialize_table(
        _count_words(docs, _broadcast_bloom_filter(chunks.select(explode("words"))))
    )
    total_words = sum(
        row.n for row in word_counts.filter(col("word").isNull()).collect()
    )

    tokens = chunks.select(
        "part", posexplode(arrays_zip("words", "seeds")).alias("place", "at")
    )
    tokens = tokens.select(
        "part", "place", col("at.words").alias("word"), col("at.seeds").alias("seed")
    )
    frequency = (coalesce("n", lit(0)) + 1) / (total_words + _PRIOR_WORDS)
    ngram_window = (
        Window.partitionBy("part").orderBy("place").rowsBetween(0, seed_words - 1)
    )
    seeds = tokens.join(word_counts, "word", "left").withColumn(
        "chance", product(frequency).over(ngram_window)
    )

    chunks_per_seed = (
        chunks.select(explode(array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    seeds = seeds.join(chunks_per_seed, "seed").withColumn(
        "chance", col("chance") * col("count")
    )
    ranked = seeds.withColumn(
        "rank", percent_rank().over(Window.partitionBy("part").orderBy("chance"))
    )
    return (
        ranked.filter((col("chance") <= max_random_match_rate) | (col("rank") <= 0.25))
        .select("part", "seed")
        .distinct()
    )


def _find_candidate_passages(
    docs: DataFrame, seed_filter: Broadcast, seed_words: int
) -> DataFrame:
    """Return each span of ``CHUNK_WORDS`` words in which a Bloom filter hit starts, with a margin on both sides."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            ngrams = combine_hashes(sliding_windows(words.hashes, seed_words))
            offsets = lengths_to_offsets(words.per_text)
            hits = _probe_bloom_filter(ngrams, seed_filter.value)
            row_indices = np.searchsorted(offsets, hits, "right") - 1
            in_bounds = hits + seed_words <= offsets[row_indices + 1]
            if not in_bounds.any():
                continue
            hits = hits[in_bounds]
            row_indices = row_indices[in_bounds]
            span_starts, first_hit_indices = np.unique(
                hits - (hits - offsets[row_indices]) % CHUNK_WORDS, return_index=True
            )
            row_indices = row_indices[first_hit_indices]
            starts = np.maximum(span_starts - _MARGIN_WORDS, offsets[row_indices])
            stops = np.minimum(
                span_starts + CHUNK_WORDS + _MARGIN_WORDS, offsets[row_indices + 1]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "first_word": starts - offsets[row_indices],
                    "words": pa.array(
                        [
                            words.hashes[start:stop]
                            for start, stop in zip(starts, stops)
                        ],
                        _HASH_LIST_TYPE,
                    ),
                    "seeds": pa.ListArray.from_arrays(
                        np.append(first_hit_indices, len(hits)), ngrams[hits]
                    ),
                }
            )

    keyed_docs = docs.select(
        tables.document_key(docs).alias("key"), col("text").cast("string")
    )
    output_schema = f"key {dict(keyed_docs.dtypes)['key']}, first_word bigint, words array<bigint>, seeds array<bigint>"
    return keyed_docs.mapInArrow(extract_passages, output_schema).withColumn(
        "passage", xxhash64("words")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    max_random_match_rate: float = 1e-7,
    min_similarity: float = 0.5,
    sufficient_match_words: int = 13,
    min_partial_match_words: int = 6,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the best alignment for each document (``key``) and each benchmark item (``item_id``) it contains.

    Words are case-insensitive alphanumeric runs. A matching word scores 2, and a substitution, insertion or deletion -1;
    ``similarity`` is the ``score`` relative to an exact match of the chunk. An alignment is a leak if it reaches
    ``min_similarity`` or the score of ``sufficient_match_words`` matching words. Below the score of
    ``min_partial_match_words`` words, which any common phrase may reach, only an exact match of the whole item counts.
    An alignment spans the words from ``start_word`` up to ``end_word``.

    Null texts, and texts and items shorter than ``seed_words`` words, never match. Duplicate rows count once, null IDs
    are kept, ties are broken by earliest position, and other columns are ignored. ``rows_per_lane`` sets the salt
    bucket size and does not affect results.
    """
    item_chunks = tables.materialize_table(
        _chunk_benchmark_items(benchmark, seed_words)
    )
    chunks = item_chunks.drop("item_id").distinct()
    seeds = tables.materialize_table(
        select_rare_seeds(chunks, docs, seed_words, max_random_match_rate)
    )
    passages = tables.materialize_table(
        _find_candidate_passages(
            docs, _broadcast_bloom_filter(seeds.select("seed")), seed_words
        )
    )

    hits = passages.select("passage", explode("seeds").alias("seed")).distinct()
    candidate_pairs = (
        hits.join(seeds, "seed")
        .select("passage", "part")
        .distinct()
        .join(chunks.select("part", col("words").alias("item_words")), "part")
        .join(passages.select("passage", "words").distinct(), "passage")
    )
    align_udf = arrow_udf(
        smith_waterman, "struct<score: bigint, start: bigint, end: bigint>"
    ).asNondeterministic()
    alignments = candidate_pairs.withColumn(
        "alignment", align_udf("item_words", "words")
    )
    similarity = col("alignment.score") / (MATCH * size("item_words"))
    alignments = alignments.select(
        "passage", "part", "alignment.*", similarity.alias("similarity")
    )
    required_similarity = when(
        col("score") < MATCH * min_partial_match_words, 1.0
    ).otherwise(min_similarity)
    matches = alignments.filter(
        (col("similarity") >= required_similarity)
        | (col("score") >= MATCH * sufficient_match_words)
    )

    passage_locations = passages.select("passage", "key", "first_word").distinct()
    matched_items = matches.join(item_chunks.select("part", "item_id"), "part")
    leaks = spread_join(
        passage_locations, matched_items, ["passage"], rows_per_lane=rows_per_lane
    )
    start, end = (
        (col("first_word") + col(bound)).alias(f"{bound}_word")
        for bound in ("start", "end")
    )
    best_match = F.min(
        struct((-col("score")).alias("rank"), start, end, "score", "similarity")
    ).alias("best")
    return (
        leaks.groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.*")
        .drop("rank")
    )


def build_contamination_report(
    docs: DataFrame, leaks: DataFrame, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, matched item count and highest-scoring leak."""
    leak_columns = ["item_id", "score", "similarity", "start_word", "end_word"]
    best_match = F.min(struct((-col("score")).alias("rank"), *leak_columns)).alias(
        "best"
    )
    leaks_by_doc = leaks.groupBy("key").agg(count("*").alias("n_items"), best_match)
    doc_keys = tables.materialize_table(
        docs.select(tables.document_key(docs).alias("key"))
    )
    report = spread_join(
        doc_keys, leaks_by_doc, ["key"], "left", rows_per_lane=rows_per_lane
    ).fillna({"n_items": 0})
    contaminated = (col("n_items") > 0).alias("contaminated")
    return report.select(
        "key.doc_id",
        contaminated,
        "n_items",
        *(f"best.{name}" for name in leak_columns),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows without leaks, unchanged. A clean document is kept even if a contaminated one has the same ID."""
    return tables.filter_by_keys(
        docs, tables.materialize_table(leaks.select("key").distinct()), "anti"
    )
