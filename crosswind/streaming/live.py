"""Streaming ingestion into the live tables and the lake."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosswind.feeds import get_feed
from crosswind.operators.readings import HourSet, to_live_rows
from crosswind.parallel import run_concurrently
from crosswind.schemas import READING_KEY
from crosswind.sources.keyed import FROM_TOPIC
from crosswind.sources.lake import ARCHIVED, to_lake_rows, read_hours
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.runner import (
    BatchWriter,
    is_compaction_due,
    run_together,
    start_validated_stream,
)

_SIMULATED_FAILURE_MESSAGE = "stopped on purpose, to rehearse a restart"


class SimulatedFailure(RuntimeError):
    """Raised to deliberately fail a stream in the middle of a micro-batch."""


def _make_upsert_writer(feed: str, warehouse: Warehouse) -> BatchWriter:
    table = warehouse.live(feed)
    table.create()

    def upsert_batch(readings: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            table.compact()
        table.upsert(to_live_rows(readings, feed), FROM_TOPIC)

    return upsert_batch


def start_live_table(
    topic: Topic, feed: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Decode, enrich and upsert a topic into its live table, keeping the highest ``seq`` per key even if it is late."""
    return start_validated_stream(
        topic,
        feed,
        _make_upsert_writer(feed, warehouse),
        warehouse.live(feed).layout.name,
        warehouse,
        every,
    )


def interrupt_streams(topics: Mapping[str, Topic], warehouse: Warehouse) -> None:
    """Simulate an outage by failing each live stream after it writes a micro-batch but before the checkpoint commit."""

    def run_until_failure(feed: str) -> None:
        upsert_batch = _make_upsert_writer(feed, warehouse)

        def upsert_and_fail(readings: DataFrame, batch_id: int) -> None:
            upsert_batch(readings, batch_id)
            raise SimulatedFailure(_SIMULATED_FAILURE_MESSAGE)

        query = start_validated_stream(
            topics[feed],
            feed,
            upsert_and_fail,
            warehouse.live(feed).layout.name,
            warehouse,
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if _SIMULATED_FAILURE_MESSAGE not in str(exc):
                raise

    run_concurrently(
        warehouse.spark, [partial(run_until_failure, feed) for feed in topics]
    )


def run_streams(
    topics: Mapping[str, Topic], warehouse: Warehouse, every: str | None = None
) -> None:
    """Run the live stream for each feed in ``topics``. If one fails, stop the others and raise its error."""
    run_together(
        *[
            partial(start_live_table, topic, feed, warehouse, every)
            for feed, topic in topics.items()
        ]
    )


def start_lake_ingest(
    topic: Topic, feed: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream a topic into the lake, deduplicating identical readings and partitioning by event date.

    A retry may arrive days after the original, so readings are deduplicated against the lake itself to avoid
    unbounded streaming state. Each micro-batch reads only the hours that its readings fall in.
    """
    lake = warehouse.lake(feed)
    dedup_columns = list(dict.fromkeys([*READING_KEY, *get_feed(feed).reading]))

    def append_new_readings(readings: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            lake.compact()
        incoming = readings.groupBy(*dedup_columns).agg(F.min("seq").alias("seq"))
        # As long as the batch's keys are small enough to broadcast, the lake rows are scanned without a shuffle.
        batch_keys = readings.select(*READING_KEY).distinct()
        existing = read_hours(lake, HourSet.of(readings)).join(
            batch_keys, list(READING_KEY), "left_semi"
        )
        new_readings = incoming.join(
            existing,
            [incoming[column].eqNullSafe(existing[column]) for column in dedup_columns],
            "left_anti",
        )
        lake.append(to_lake_rows(new_readings, feed, ARCHIVED))

    return start_validated_stream(
        topic, feed, append_new_readings, f"{feed}_lake_ingest", warehouse, every
    )
