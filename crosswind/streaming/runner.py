"""Helpers for starting and monitoring streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosswind.jobs.intake import screened
from crosswind.sources.keyed import ParquetTable
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

BATCHES_PER_COMPACTION = 100
_POLL_INTERVAL_SECONDS = 0.2


def is_compaction_due(batch_id: int) -> bool:
    """Return whether to compact before this batch. A stream is its tables' only writer, so it compacts them itself."""
    return batch_id > 0 and batch_id % BATCHES_PER_COMPACTION == 0


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    name: str,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or changed rows to an idempotent ``write_batch``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{name} in {warehouse.root}")
        .outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def start_validated_stream(
    topic: Topic,
    feed: str,
    write_batch: BatchWriter,
    name: str,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Pass a topic's valid readings to ``write_batch`` and route invalid messages to the rejects table for ``name``."""
    rejects_table = warehouse.rejects(name)

    def validate_and_write(messages: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            rejects_table.compact()
        with screened(messages, feed, rejects_table.upsert) as readings:
            write_batch(readings, batch_id)

    return start_stream(topic.stream(), validate_and_write, name, warehouse, every)


def start_upsert_stream(
    changes: DataFrame,
    table: ParquetTable,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream's new or changed rows. Later micro-batches overwrite earlier rows with the same key."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            table.compact()
        # Adaptive query execution is disabled in a stateful stream's session, so every state partition would write its
        # own small files. A union inherits the session of its left side, which moves the batch to the main session.
        main_session_df = (
            warehouse.spark.range(0)
            .drop("id")
            .unionByName(batch_df, allowMissingColumns=True)
        )
        table.upsert(main_session_df, batch_id)

    return start_stream(changes, upsert_batch, table.layout.name, warehouse, every)


def run_together(*starters: Callable[[], StreamingQuery]) -> None:
    """Start queries and wait for all to terminate. If one fails or cannot start, stop the others and raise."""
    queries: list[StreamingQuery] = []
    try:
        for start_query in starters:
            queries.append(start_query())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
