"""Fit a Katz backoff language model (Katz, 1987) on a full corpus.

    P(word | context) = discounted count of (context, word) / total context count      if the n-gram was observed
                      = backoff weight of the context * P(word | shorter context)      otherwise

Good-Turing discounting is applied to counts up to five, and each backoff weight redistributes exactly the reserved
probability mass. If a context reserves no mass, its total is incremented by one so that no text has zero probability.
The reserved unigram mass is split evenly across unseen words, whose number is assumed to be the vocabulary size + 1.

The model is not pruned. Counts and weights are stored in sharded tables, and the shard count scales with the corpus.
Each task pre-aggregates its own text and emits one packed row per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, listagg, lit, log10, posexplode

from crosswind.llm import ngrams, tables, varints
from crosswind.llm.batches import split_text_batches

MAX_DISCOUNTED_COUNT = 5
SHARD_SCHEMA = "shard bigint, length bigint, packed binary"


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters. ``discounts`` has one row per n-gram length and one column per count."""

    discounts: np.ndarray
    tokens: int
    types: int
    freed_by_words: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def word_total(self) -> int:
        return self.tokens + (self.freed_by_words == 0)

    @property
    def unseen_word_probability(self) -> float:
        return (self.freed_by_words or 1) / self.word_total / (self.types + 1)

    def discounted(self, counts: np.ndarray, length: int) -> np.ndarray:
        return counts * self.discounts[length - 1].take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``counts`` packs n-gram counts; ``contexts`` packs context totals and bit-cast log weights."""

    counts: DataFrame
    contexts: DataFrame
    lexicon: Broadcast
    smoothing: SmoothingParams
    tokens_per_shard: int

    def save(self, path: str) -> None:
        """Write the model as four Parquet tables in a new directory, so that other applications can score with it."""
        spark = self.counts.sparkSession
        lexicon = self.lexicon.value
        settings = {
            "smoothing": {
                **asdict(self.smoothing),
                "discounts": self.smoothing.discounts.tolist(),
            },
            "sharding": [lexicon.shards, lexicon.tokens_per_share],
            "tokens_per_shard": self.tokens_per_shard,
        }
        lexicon_table = pa.table(
            {
                "rank": np.arange(len(lexicon.hashes)),
                "word": lexicon.hashes,
                "n": lexicon.counts,
            }
        )
        tables.materialize_table(self.counts, f"{path}/counts")
        tables.materialize_table(self.contexts, f"{path}/contexts")
        tables.materialize_table(
            spark.createDataFrame(lexicon_table), f"{path}/lexicon"
        )
        tables.materialize_table(
            spark.createDataFrame(pa.Table.from_pylist([settings])), f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        (settings,) = spark.read.parquet(f"{path}/settings").toArrow().to_pylist()
        lexicon_table = spark.read.parquet(f"{path}/lexicon").toArrow().sort_by("rank")
        lexicon = ngrams.Lexicon(
            lexicon_table["word"].to_numpy(),
            lexicon_table["n"].to_numpy(),
            *settings["sharding"],
        )
        smoothing = SmoothingParams(
            np.array(settings["smoothing"].pop("discounts")), **settings["smoothing"]
        )
        counts, contexts = (
            spark.read.parquet(f"{path}/{name}") for name in ("counts", "contexts")
        )
        return cls(
            counts,
            contexts,
            spark.sparkContext.broadcast(lexicon),
            smoothing,
            settings["tokens_per_shard"],
        )


def good_turing_discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Return the discount factors for counts 0 through 6+, given the number of n-grams with each count.

    A count is not discounted if the data is too sparse to give an estimate between 0 and 1.
    """
    n = np.array(
        [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        np.float64,
    )
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1]
        factors = ((counts + 1) * n[counts + 1] / (counts * n[counts]) - correction) / (
            1 - correction
        )
    return np.concatenate(
        [
            [1],
            np.where((factors > 0) & (factors < 1) & (correction < 1), factors, 1),
            [1],
        ]
    )


def fit_katz_model(
    docs: DataFrame,
    order: int = 2,
    tokens_per_shard: int = 500_000,
    lexicon_size: int = 1 << 20,
) -> KatzModel:
    """Count all n-grams in ``text`` up to ``order``, then compute the discounts and backoff weights.

    All rows are counted, including duplicates. Null text is treated as empty and contributes only the end token.
    ``tokens_per_shard`` and ``lexicon_size`` bound task memory and do not affect probabilities. A model fitted on an
    empty DataFrame assigns probability one to every text.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    texts = docs.select(col("text").cast("string"))
    word_counts = tables.materialize_table(_count_words(texts))
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    word_count_of_counts = dict(word_counts.groupBy("n").count().collect())
    lexicon = _broadcast_lexicon(
        word_counts, word_count_of_counts, tokens_per_shard, lexicon_size
    )
    shards = tables.materialize_table(_count_ngrams(texts, lexicon, order))
    smoothing = _estimate_smoothing(word_count_of_counts, shards, order)

    contexts: list[DataFrame] = []
    for length in range(1, order):
        masses = _compute_context_masses(
            shards, word_counts, lexicon, smoothing, length
        )
        contexts.append(
            tables.materialize_table(
                _compute_backoff_weights(
                    masses, contexts[-1] if contexts else None, smoothing, length
                )
            )
        )
    packed_contexts = reduce(
        DataFrame.union,
        (_pack_shards(df, lexicon, length) for length, df in enumerate(contexts, 1)),
    )

    ngram_counts = shards.select("shard", posexplode("levels").alias("level", "packed"))
    ngram_counts = ngram_counts.select(
        "shard", (col("level") + 2).cast("bigint").alias("length"), "packed"
    )
    counts = tables.materialize_table(_pack_shards(word_counts, lexicon, 1)).union(
        ngram_counts
    )
    return KatzModel(
        counts,
        tables.materialize_table(packed_contexts),
        lexicon,
        smoothing,
        tokens_per_shard,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * ngrams.BLOCK_BYTES):
            yield pa.record_batch(
                list(np.unique(ngrams.tokenize(batch)[0], return_counts=True)),
                ["word", "n"],
            )

    return (
        texts.mapInArrow(count_partition, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _broadcast_lexicon(
    word_counts: DataFrame,
    count_of_counts: dict[int, int],
    tokens_per_shard: int,
    max_size: int,
) -> Broadcast:
    counts = sorted(count_of_counts, reverse=True)
    cutoff_index = int(
        np.searchsorted(
            np.cumsum([count_of_counts[count] for count in counts]), max_size, "right"
        )
    )
    in_lexicon = (col("n") > [*counts, 0][cutoff_index]) | (
        col("word") == ngrams.BOUNDARY
    )
    hashes, token_counts = (
        column.to_numpy() for column in word_counts.filter(in_lexicon).toArrow().columns
    )
    if not count_of_counts:
        hashes = np.array([ngrams.BOUNDARY])
        token_counts = np.array([0])
    ranking = np.lexsort([hashes, -token_counts, hashes != ngrams.BOUNDARY])

    sc = word_counts.sparkSession.sparkContext
    n_tokens = sum(count * n_types for count, n_types in count_of_counts.items())
    n_shards = max(-(-n_tokens // tokens_per_shard), sc.defaultParallelism)
    return sc.broadcast(
        ngrams.Lexicon(
            hashes[ranking],
            token_counts[ranking],
            n_shards,
            n_tokens // n_shards // 16 + 1,
        )
    )


def _count_ngrams(texts: DataFrame, lexicon: Broadcast, order: int) -> DataFrame:
    """Return one row per shard with n-gram counts and a histogram of low counts for each length from 2 to ``order``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ngrams.BLOCK_BYTES):
            tokens, lengths = ngrams.tokenize(batch)
            tokens, positions = ngrams.pad_with_boundaries(
                lexicon.value.shorten(tokens), lengths, order
            )
            yield lexicon.value.deal(
                ngrams.sum_ngram_counts(
                    [tokens[positions - lag] for lag in reversed(range(order))]
                ),
                order,
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        levels = [varints.unpack(partial_counts["packed"], order + 1)[0]]
        for length in range(order, 1, -1):
            levels.insert(
                0, ngrams.sum_ngram_counts(levels[0][-length - 1 : -1], levels[0][-1])
            )
        packed = [varints.pack(level)[0].as_py() for level in levels[:-1]]
        count_of_counts = [
            np.bincount(level[-1][level[-1] <= MAX_DISCOUNTED_COUNT + 1])
            for level in levels[:-1]
        ]
        return pa.table(
            {
                "shard": partial_counts["shard"][:1],
                "levels": [packed],
                "frequencies": [count_of_counts],
            }
        )

    output_schema = (
        "shard bigint, levels array<binary>, frequencies array<array<bigint>>"
    )
    return (
        texts.mapInArrow(count_partition, SHARD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, output_schema)
    )


def _estimate_smoothing(
    word_count_of_counts: dict[int, int], shards: DataFrame, order: int
) -> SmoothingParams:
    levels = shards.select(posexplode("frequencies").alias("level", "by_count"))
    totals = (
        levels.select("level", posexplode("by_count").alias("n", "types"))
        .groupBy("level", "n")
        .sum("types")
    )
    count_of_counts = [word_count_of_counts, *({} for _ in range(1, order))]
    for level, count, n_types in totals.collect():
        count_of_counts[level + 1][count] = n_types
    discounts = np.array([good_turing_discounts(level) for level in count_of_counts])
    reserved_mass = sum(
        (1 - factor) * count * word_count_of_counts.get(count, 0)
        for count, factor in enumerate(discounts[0])
    )
    n_tokens = sum(count * n_types for count, n_types in word_count_of_counts.items())
    return SmoothingParams(
        discounts, n_tokens, sum(word_count_of_counts.values()), float(reserved_mass)
    )


def _word_columns(length: int) -> list[str]:
    return [f"word_{position}" for position in range(length)]


def _map_shards(
    shards: DataFrame, func: Callable[[pa.Array], list], schema: dict[str, str]
) -> DataFrame:
    """Apply ``func`` to the packed levels of each shard and return the results as unpacked rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for levels in batch["levels"]:
                yield pa.record_batch(func(levels.values), list(schema))

    return shards.select("levels").mapInArrow(
        map_partition, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )


def _compute_context_masses(
    shards: DataFrame,
    word_counts: DataFrame,
    lexicon: Broadcast,
    smoothing: SmoothingParams,
    length: int,
) -> DataFrame:
    """Sum each context's count, reserved mass (``freed``) and discounted lower-order successor counts (``below``)."""
    context_cols = _word_columns(length)

    def unpack_level(levels: pa.Array, ngram_length: int) -> np.ndarray:
        return varints.unpack(
            levels[ngram_length - 2 : ngram_length - 1], ngram_length + 1
        )[0]

    def compute_partial_sums(levels: pa.Array) -> list[np.ndarray]:
        table = unpack_level(levels, length + 1)
        suffixes, counts = table[1:-1], table[-1]
        if length > 1:
            suffix_counts = ngrams.lookup_ngrams(
                unpack_level(levels, length), suffixes
            )[0]
        else:
            suffix_counts = np.where(
                suffixes[0] >= 0, lexicon.value.counts.take(suffixes[0], mode="clip"), 0
            )
        contexts, context_ids = ngrams.distinct(table[:length])
        masses = (
            counts,
            counts - smoothing.discounted(counts, length + 1),
            smoothing.discounted(suffix_counts, length),
        )
        return [*contexts, *(np.bincount(context_ids, mass) for mass in masses)]

    def extract_rare_successors(levels: pa.Array) -> list[np.ndarray]:
        bigrams = unpack_level(levels, 2)[:2]
        return list(bigrams.compress(bigrams[1] < 0, axis=1))

    mass_cols = ["seen", "freed", "below"]
    partial_sums = _map_shards(
        shards,
        compute_partial_sums,
        dict.fromkeys(context_cols, "bigint") | dict.fromkeys(mass_cols, "double"),
    )
    if length == 1:
        # Join to get the counts of words outside the lexicon. These words are all rare, so the join has no hot keys.
        rare_successors = _map_shards(
            shards, extract_rare_successors, {"word_0": "bigint", "word": "bigint"}
        ).join(word_counts, "word")
        discount = lit(smoothing.discounts[0].tolist())[
            least("n", lit(MAX_DISCOUNTED_COUNT + 1))
        ]
        partial_sums = partial_sums.unionByName(
            rare_successors.select("word_0", (col("n") * discount).alias("below")), True
        )
    return partial_sums.groupBy(context_cols).agg(
        *(F.sum(name).alias(name) for name in mass_cols)
    )


def _compute_backoff_weights(
    masses: DataFrame,
    lower_order: DataFrame | None,
    smoothing: SmoothingParams,
    length: int,
) -> DataFrame:
    """Compute each context's ``total`` and the backoff ``log_weight`` that normalizes its probabilities."""
    context_cols = _word_columns(length)
    if lower_order is None:
        masses = masses.withColumn("total_below", lit(smoothing.word_total))
    else:
        masses = masses.join(
            lower_order.drop("log_weight").toDF(*context_cols[1:], "total_below"),
            context_cols[1:],
        )
    pseudocount = (col("freed") == 0).cast("bigint")
    total = col("seen").cast("bigint") + pseudocount
    reserved_mass = (col("freed") + pseudocount) / total
    normalizer = (col("total_below") - col("below")) / col("total_below")
    return masses.select(
        *context_cols,
        total.alias("total"),
        log10(reserved_mass / normalizer).alias("log_weight"),
    )


def _pack_shards(df: DataFrame, lexicon: Broadcast, length: int) -> DataFrame:
    """Pack a table of n-grams and their 64-bit values into one row per shard."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array(
                [column.to_numpy().view(np.int64) for column in batch.columns]
            )
            table[:length] = [
                lexicon.value.shorten(column) for column in table[:length]
            ]
            yield lexicon.value.deal(table, length)

    return (
        df.mapInArrow(pack_partition, SHARD_SCHEMA)
        .groupBy("shard", "length")
        .agg(listagg("packed").alias("packed"))
    )
