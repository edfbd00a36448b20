"""Ingestion queries: convert captured frames and weather responses to messages, and decode those into typed columns.

Frame queries read the ``camera_frames`` table, or the image files under ``capture_folder`` if one is given.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crosswind.feeds import WEATHER
from crosswind.functions.boxes import DEFAULT_THRESHOLD
from crosswind.jobs import producers
from crosswind.operators import detection, frames, polling
from crosswind.operators.messages import decode_messages, decode_published_readings
from crosswind.sources.tables import read_capture_folder, read_table
from crosswind.sources.warehouse import Warehouse
from crosswind.vision.detectors import Detector, PatchDetector
from crosswind.vision.png import Decoder, decode_grey_png

# Default poll schedule: on the hour throughout the day covered by the response log.
HOURLY_POLLS = polling.PollSchedule(datetime(2025, 1, 8), count=24)


def _read_capture_files(
    spark: SparkSession, data_dir: str, capture_folder: str | None
) -> DataFrame:
    if capture_folder:
        return read_capture_folder(spark, capture_folder)
    return read_table(spark, data_dir, "camera_frames")


def _read_decoded_messages(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, f"{feed}_messages"), feed).drop(
        "received_at", "payload"
    )


def read_frames(
    spark: SparkSession, data_dir: str, capture_folder: str | None = None
) -> DataFrame:
    """Return every captured frame with its street, capture time and size."""
    return frames.describe_frames(
        frames.select_frames(_read_capture_files(spark, data_dir, capture_folder))
    )


def stale_frames(
    spark: SparkSession, data_dir: str, capture_folder: str | None = None
) -> DataFrame:
    """Return every frame, flagged as stale if it duplicates the camera's previous image."""
    return frames.mark_stale(
        frames.select_frames(_read_capture_files(spark, data_dir, capture_folder))
    )


def detect_objects(
    spark: SparkSession,
    data_dir: str,
    capture_folder: str | None = None,
    make_detector: Callable[[], Detector] = PatchDetector,
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Return one row per detected bounding box. An empty or unreadable frame yields one row without a box."""
    captured_frames = frames.select_frames(
        _read_capture_files(spark, data_dir, capture_folder)
    ).drop("modified_at")
    return detection.label_detections(
        detection.detect_objects(captured_frames, make_detector, decode)
    )


def frames_to_topic(
    spark: SparkSession,
    data_dir: str,
    capture_folder: str | None = None,
    make_detector: Callable[[], Detector] = PatchDetector,
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Detect objects in every readable frame, publish the counts, and return the published messages."""
    warehouse = Warehouse.temporary(spark)
    topic = warehouse.folder_topic("traffic")
    unreadable = warehouse.table(producers.UNREADABLE_FRAMES)
    producers.publish_frames(
        _read_capture_files(spark, data_dir, capture_folder),
        make_detector,
        topic,
        unreadable,
        decode=decode,
    )
    return decode_published_readings(topic.read(), "traffic")


def traffic_producer(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Publish counts of the logged detections and return the published messages."""
    topic = Warehouse.temporary(spark).folder_topic("traffic")
    producers.publish_detections(
        read_table(spark, data_dir, "frame_detections"), topic, threshold
    )
    return decode_published_readings(topic.read(), "traffic")


def lookup_weather(
    spark: SparkSession, data_dir: str, polls: polling.PollSchedule = HOURLY_POLLS
) -> DataFrame:
    """Poll the weather for every site by replaying the logged service responses."""
    service = polling.make_replay_service(
        read_table(spark, data_dir, "weather_responses")
    )
    return polling.lookup_weather(read_table(spark, data_dir, "sites"), service, polls)


def weather_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and publish the logged weather responses, and return the messages with their wire-format field names."""
    topic = Warehouse.temporary(spark).folder_topic("weather")
    producers.publish_weather(read_table(spark, data_dir, "weather_responses"), topic)
    return decode_published_readings(topic.read(), "weather").withColumnsRenamed(
        dict(WEATHER.wire_names)
    )


def poll_weather_to_topic(
    spark: SparkSession, data_dir: str, polls: polling.PollSchedule = HOURLY_POLLS
) -> DataFrame:
    """Run the weather producer end to end against replayed responses and return the published messages."""
    topic = Warehouse.temporary(spark).folder_topic("weather")
    service = polling.make_replay_service(
        read_table(spark, data_dir, "weather_responses")
    )
    producers.poll_weather(read_table(spark, data_dir, "sites"), service, polls, topic)
    return decode_published_readings(topic.read(), "weather")


def decode_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every traffic message into typed columns, with its rejection reason if invalid."""
    return _read_decoded_messages(spark, data_dir, "traffic")


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every weather message into typed columns, with its rejection reason if invalid."""
    return _read_decoded_messages(spark, data_dir, "weather")
