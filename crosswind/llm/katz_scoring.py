"""Score texts with a Katz model that is too large to fit on a single machine.

Texts are batched into blocks. Each block deduplicates its n-grams and sends one batched lookup to each shard, so even
the most frequent n-gram is requested only once per block. The responses are then used to score the block's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from crosswind.llm import ngrams, tables, varints
from crosswind.llm.batches import lengths_to_offsets, split_text_batches
from crosswind.llm.katz import SHARD_SCHEMA, KatzModel, SmoothingParams
from crosswind.llm.words import sliding_windows

UNIGRAM_PSEUDOCOUNT = 0.5

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the in-vocabulary token count (``n_known``) and two log10 probabilities per row.

    ``score`` comes from the Katz model, and ``unigram_score`` from a unigram baseline with add-0.5 smoothing.
    Null text is treated as empty and has only the end token. Duplicate rows and rows with a null id are scored
    normally. Other columns are ignored.
    """
    lexicon = model.lexicon
    smoothing = model.smoothing
    blocks = tables.materialize_table(_tokenize_into_blocks(docs, lexicon))
    ngram_stats = tables.materialize_table(_fetch_ngram_stats(blocks, model))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, positions, lengths = _unpack_block_tokens(block, smoothing.order)
        stats = [
            _map_stats_to_positions(tokens, responses, lexicon.value, length, smoothing)
            for length in range(1, smoothing.order + 1)
        ]
        word_counts = stats[0][0, positions]
        smoothed_total = smoothing.tokens + UNIGRAM_PSEUDOCOUNT * (smoothing.types + 1)
        token_metrics = {
            "n_known": (word_counts > 0).astype(np.int64),
            "unigram_score": np.log10(
                (word_counts + UNIGRAM_PSEUDOCOUNT) / smoothed_total
            ),
            "score": _log_probabilities(stats, positions, smoothing.order, smoothing),
        }
        doc_metrics = {
            name: np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for name, values in token_metrics.items()
        }
        return pa.table(
            {"doc_id": block["doc_ids"][0].values, "n_tokens": lengths, **doc_metrics}
        )

    return (
        blocks.groupBy("block")
        .cogroup(ngram_stats.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _log_probabilities(
    stats: list[np.ndarray],
    positions: np.ndarray,
    length: int,
    smoothing: SmoothingParams,
) -> np.ndarray:
    """Return the log10 probability of each token at ``positions``, given the preceding ``length - 1`` tokens."""
    starts = positions - length + 1
    counts = stats[length - 1][0, starts]
    seen = counts > 0
    log_probs = np.empty(len(positions))
    if length == 1:
        totals = smoothing.word_total
        log_probs[~seen] = np.log10(smoothing.unseen_word_probability)
    else:
        _, context_totals, log_weights = stats[length - 2]
        totals = context_totals[starts[seen]]
        backoff_log_probs = _log_probabilities(
            stats, positions[~seen], length - 1, smoothing
        )
        log_probs[~seen] = (
            log_weights[starts[~seen]].view(np.float64) + backoff_log_probs
        )
    log_probs[seen] = np.log10(smoothing.discounted(counts[seen], length) / totals)
    return log_probs


def _tokenize_into_blocks(docs: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Tokenize whole documents into blocks, each with a unique id, ``doc_ids``, ``lengths`` and packed ``tokens``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ngrams.BLOCK_BYTES):
            tokens, lengths = ngrams.tokenize(batch)
            list_arrays = [
                pa.ListArray.from_arrays([0, len(batch)], values)
                for values in (batch["doc_id"], lengths)
            ]
            packed = varints.pack(lexicon.value.shorten(tokens)[None])
            yield pa.record_batch(
                [*list_arrays, packed], ["doc_ids", "lengths", "tokens"]
            )

    texts = docs.select(tables.doc_id(), col("text").cast("string"))
    blocks = texts.mapInArrow(
        build_blocks, "doc_ids array<bigint>, lengths array<bigint>, tokens binary"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _unpack_block_tokens(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = block["lengths"][0].values.to_numpy()
    return (
        *ngrams.pad_with_boundaries(
            varints.unpack(block["tokens"], 1)[0][0], lengths, order
        ),
        lengths,
    )


def _filter_by_ngram_length(table: pa.Table, length: int) -> pa.Table:
    return table.filter(pc.equal(table["length"], length))


def _fetch_ngram_stats(blocks: DataFrame, model: KatzModel) -> DataFrame:
    """Look up n-gram counts, plus context totals and weights below the highest order, preserving request order."""
    lexicon = model.lexicon
    order = model.smoothing.order

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            tokens = _unpack_block_tokens(block, order)[0]
            for length in range(1, order + 1):
                request_batch = lexicon.value.deal(
                    ngrams.distinct(sliding_windows(tokens, length))[0], length
                )
                yield request_batch.append_column(
                    "block", pa.repeat(block["block"][0], len(request_batch))
                )

    def lookup_stats(requests: pa.Table, shard: pa.Table) -> pa.Table:
        responses = []
        for length in range(1, order + 1):
            level_requests = _filter_by_ngram_length(requests, length)
            level_data = _filter_by_ngram_length(shard, length)
            grams, offsets = varints.unpack(level_requests["packed"], length)
            stats = [
                ngrams.lookup_ngrams(
                    varints.unpack(level_data["counts"], length + 1)[0], grams
                )
            ]
            if length < order:
                stats.append(
                    ngrams.lookup_ngrams(
                        varints.unpack(level_data["contexts"], length + 2)[0], grams
                    )
                )
            request_keys = level_requests.select(["block", "length", "shard"])
            responses.append(
                request_keys.append_column(
                    "packed", varints.pack(np.vstack(stats), offsets)
                )
            )
        return pa.concat_tables(responses)

    # If the input is much larger than the training corpus, salt the requests and replicate each shard once per salt.
    n_tokens = (
        blocks.select(explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    )
    n_salts = n_tokens // (2 * lexicon.value.shards * model.tokens_per_shard) + 1
    requests = blocks.drop("doc_ids").mapInArrow(
        build_requests, f"{SHARD_SCHEMA}, block bigint"
    )
    requests = requests.withColumn("lane", pmod(F.hash("block"), lit(n_salts)))
    shards = model.counts.withColumnRenamed("packed", "counts")
    shards = shards.unionByName(
        model.contexts.withColumnRenamed("packed", "contexts"), allowMissingColumns=True
    )
    shards = shards.withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        shards.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        lookup_stats, "block bigint, length bigint, shard bigint, packed binary"
    )


def _map_stats_to_positions(
    tokens: np.ndarray,
    responses: pa.Table,
    lexicon: ngrams.Lexicon,
    length: int,
    smoothing: SmoothingParams,
) -> np.ndarray:
    """Return the fetched statistics for the n-gram starting at each position in a block."""
    grams, inverse = ngrams.distinct(sliding_windows(tokens, length))
    n_columns = 3 if length < smoothing.order else 1
    stats = varints.unpack(
        _filter_by_ngram_length(responses, length).sort_by("shard")["packed"], n_columns
    )[0]
    request_indices = np.empty(grams.shape[1], np.intp)
    request_indices[lexicon.shard_order(grams)[0]] = np.arange(len(request_indices))
    return stats.take(request_indices[inverse], axis=1)
