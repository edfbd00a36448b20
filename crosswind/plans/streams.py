"""Streaming queries. Each query processes all available input and returns the stored stream output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit
from pyspark.sql.streaming import StreamingQuery

from crosswind.feeds import FEEDS
from crosswind.jobs.captures import CapturePublisher
from crosswind.operators.messages import decode_published_readings
from crosswind.plans import inputs
from crosswind.schemas import (
    CAPTURED_FILE,
    FRAME_DETECTION,
    READING_KEY,
    TRAFFIC_READING,
)
from crosswind.sources.tables import stream_parquet, table_path
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming import aggregates, live, producers, spans, totals
from crosswind.streaming.runner import run_together
from crosswind.vision.detectors import Detector, PatchDetector
from crosswind.vision.png import Decoder, decode_grey_png


def _consume(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    *starters: Callable[..., StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    topic = inputs.topic(spark, data_dir, feed)
    run_together(
        *[
            partial(start_query, topic=topic, warehouse=warehouse)
            for start_query in starters
        ]
    )
    return warehouse


def traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the traffic topic and return the live traffic table."""
    return (
        _consume(
            spark, data_dir, "traffic", partial(live.start_live_table, feed="traffic")
        )
        .live("traffic")
        .read()
    )


def weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the weather topic and return the live weather table."""
    return (
        _consume(
            spark, data_dir, "weather", partial(live.start_live_table, feed="weather")
        )
        .live("weather")
        .read()
    )


def run_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt both live streams in their first micro-batch, resume them, and summarize the tables per street."""
    warehouse = Warehouse.temporary(spark)
    topics = {feed: inputs.topic(spark, data_dir, feed) for feed in FEEDS}
    live.interrupt_streams(
        {feed: replace(topic, files_per_batch=1) for feed, topic in topics.items()},
        warehouse,
    )
    live.run_streams(topics, warehouse)

    def summarize_feed(feed: str, measure: str) -> DataFrame:
        by_street = (
            warehouse.live(feed).read().groupBy(lit(feed).alias("feed"), "street")
        )
        return by_street.agg(
            count("*").alias("live_rows"),
            F.min("execution_time").alias("first_time"),
            F.max("execution_time").alias("last_time"),
            avg(measure).alias("mean_value"),
        )

    return summarize_feed("traffic", "car").unionByName(
        summarize_feed("weather", "humidity")
    )


def _publish_captures(
    data_dir: str, capture_folder: str | None, publisher: CapturePublisher
) -> None:
    if capture_folder:
        run_together(partial(producers.start_folder_watcher, capture_folder, publisher))
    else:
        frames = stream_parquet(
            publisher.warehouse.spark,
            table_path(data_dir, "camera_frames"),
            CAPTURED_FILE,
        )
        run_together(partial(producers.start_frame_publisher, frames, publisher))


def stream_frames_to_topic(
    spark: SparkSession, data_dir: str, capture_folder: str | None = None
) -> DataFrame:
    """Detect and count vehicles in each frame as it is captured, and return the published traffic messages."""
    warehouse = Warehouse.temporary(spark)
    topic = warehouse.folder_topic("traffic")
    _publish_captures(
        data_dir, capture_folder, CapturePublisher(topic, warehouse, PatchDetector)
    )
    return decode_published_readings(topic.read(), "traffic")


def capture_folder_to_live(
    spark: SparkSession,
    data_dir: str,
    capture_folder: str | None = None,
    make_detector: Callable[[], Detector] = PatchDetector,
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Ingest a folder where each camera overwrites its file; return live traffic with message counts per key."""
    warehouse = Warehouse.temporary(spark)
    topic = warehouse.folder_topic("traffic")
    publisher = CapturePublisher(
        topic, warehouse, make_detector, decode, one_folder=True
    )
    _publish_captures(data_dir, capture_folder, publisher)
    live.run_streams({"traffic": topic}, warehouse)
    counts_df = (
        decode_published_readings(topic.read(), "traffic")
        .groupBy(*READING_KEY)
        .agg(count("*").alias("messages"))
    )
    joined_df = warehouse.live("traffic").read().join(counts_df, list(READING_KEY))
    return joined_df.select(*TRAFFIC_READING, "traffic_density", "messages")


def stream_detections_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish detection counts to the traffic topic, consume it, and return the live traffic table."""
    warehouse = Warehouse.temporary(spark)
    topic = warehouse.folder_topic("traffic")
    detections = stream_parquet(
        spark, table_path(data_dir, "frame_detections"), FRAME_DETECTION
    )
    run_together(
        partial(producers.start_detection_publisher, detections, topic, warehouse)
    )
    live.run_streams({"traffic": topic}, warehouse)
    return warehouse.live("traffic").read()


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated traffic readings into the lake and return its contents."""
    warehouse = _consume(
        spark, data_dir, "traffic", partial(live.start_lake_ingest, feed="traffic")
    )
    return (
        warehouse.lake("traffic")
        .read()
        .select(*TRAFFIC_READING, "year", "month", "day")
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per street over sliding ten-minute windows. Very late messages go to a separate table."""
    warehouse = _consume(
        spark,
        data_dir,
        "traffic",
        aggregates.start_traffic_windows,
        aggregates.start_late_traffic,
    )
    return aggregates.read_traffic_windows(warehouse)


def stream_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current weather conditions for each street."""
    warehouse = _consume(spark, data_dir, "weather", aggregates.start_current_weather)
    return warehouse.table(aggregates.CURRENT_WEATHER).read()


def stream_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weather by street and part of day."""
    return aggregates.read_weather_rollup(
        _consume(spark, data_dir, "weather", aggregates.start_weather_rollup)
    )


def stream_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the traffic and weather topics into hourly metrics per street."""
    warehouse = Warehouse.temporary(spark)
    traffic_topic, weather_topic = (
        inputs.topic(spark, data_dir, feed) for feed in ("traffic", "weather")
    )
    run_together(
        partial(aggregates.start_street_hours, traffic_topic, weather_topic, warehouse)
    )
    return aggregates.read_street_hours(warehouse)


def stream_vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running vehicle totals used by the pie and bar charts."""
    return (
        _consume(spark, data_dir, "traffic", totals.start_vehicle_totals)
        .table(totals.VEHICLE_TOTALS)
        .read()
    )


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of high-density messages on a street."""
    return spans.read_alerts(
        _consume(spark, data_dir, "traffic", spans.start_congestion_alerts)
    )


def stream_silent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each street's reporting gaps longer than one hour."""
    return spans.read_silences(
        _consume(spark, data_dir, "traffic", spans.start_silence_watch)
    )
