"""Producers that run as streaming queries.

Each micro-batch is published with its own idempotency key, which lets a folder topic skip duplicate deliveries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.boxes import DEFAULT_THRESHOLD
from crosswind.functions.clock import whole_seconds
from crosswind.jobs.captures import CAPTURES, CapturePublisher
from crosswind.jobs.producers import poll_weather, publish_detections
from crosswind.operators.polling import PollSchedule, WeatherService
from crosswind.sources.tables import read_capture_folder
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.runner import is_compaction_due, start_stream


def start_frame_publisher(
    writes: DataFrame, publisher: CapturePublisher, every: str | None = None
) -> StreamingQuery:
    """Publish each new capture from a stream of file writes."""

    def publish_batch(files: DataFrame, batch_id: int) -> None:
        publisher.publish(
            lambda since: files,
            batch_id,
            _idempotency_key(files, batch_id),
            is_compaction_due(batch_id),
        )

    return start_stream(
        writes, publish_batch, CAPTURES.name, publisher.warehouse, every
    )


def start_folder_watcher(
    folder: str, publisher: CapturePublisher, every: str | None = None
) -> StreamingQuery:
    """Poll a folder on each trigger and publish new captures. Spark's file source would miss any that reuse a path."""
    spark = publisher.warehouse.spark

    def poll_folder(tick_df: DataFrame, batch_id: int) -> None:
        read_captures = partial(read_capture_folder, spark, folder)
        publisher.publish(
            read_captures,
            batch_id,
            _idempotency_key(tick_df, batch_id),
            is_compaction_due(batch_id),
        )

    return start_stream(
        _tick_stream(spark), poll_folder, CAPTURES.name, publisher.warehouse, every
    )


def start_detection_publisher(
    detections: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    every: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Publish a traffic message for each frame in a stream of detections."""

    def publish_batch(frames: DataFrame, batch_id: int) -> None:
        publish_detections(frames, topic, threshold, _idempotency_key(frames, batch_id))

    return start_stream(
        detections, publish_batch, "published_detections", warehouse, every
    )


def start_weather_poller(
    sites: DataFrame,
    service: WeatherService,
    topic: Topic,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Poll every site's weather on each trigger and publish the responses, timestamped in the session time zone."""

    def poll_sites(tick_df: DataFrame, batch_id: int) -> None:
        now = tick_df.select(whole_seconds(localtimestamp())).first()[0]
        poll_weather(
            sites,
            service,
            PollSchedule(now),
            topic,
            _idempotency_key(tick_df, batch_id),
        )

    return start_stream(
        _tick_stream(warehouse.spark), poll_sites, "weather_polls", warehouse, every
    )


def _tick_stream(spark: SparkSession) -> DataFrame:
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def _idempotency_key(batch_df: DataFrame, batch_id: int) -> str:
    """Combine the query ID and batch ID. The query ID is tied to the checkpoint, so keys stay unique after a reset."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
