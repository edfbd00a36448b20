"""Producers that publish sensor data to the traffic and weather topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from crosswind.functions.boxes import DEFAULT_THRESHOLD
from crosswind.operators.detection import (
    count_vehicles,
    detect_objects,
    detections_to_readings,
)
from crosswind.operators.frames import select_frames
from crosswind.operators.messages import (
    filter_accepted,
    encode_messages,
    filter_rejected,
)
from crosswind.operators.polling import (
    PollSchedule,
    WeatherService,
    flatten_weather,
    lookup_weather,
)
from crosswind.schemas import TableLayout
from crosswind.sources.keyed import KeyedTable, new_generation
from crosswind.sources.scratch import cached
from crosswind.sources.topics import Topic
from crosswind.vision.detectors import Detector
from crosswind.vision.png import Decoder, decode_grey_png

UNREADABLE_FRAMES = TableLayout(
    "unreadable_frames",
    {
        "file_path": "string",
        "street": "string",
        "execution_time": "timestamp_ntz",
        "reject_reason": "string",
    },
    key=("execution_time", "file_path"),
    key_date="execution_time",
)


def publish_frames(
    captured_files: DataFrame,
    make_detector: Callable[[], Detector],
    topic: Topic,
    rejects_table: KeyedTable,
    threshold: float = DEFAULT_THRESHOLD,
    decode: Decoder = decode_grey_png,
    label: str | None = None,
) -> None:
    """Detect and count vehicles, publish one traffic message per readable frame and record the unreadable frames."""
    detections = detect_objects(
        select_frames(captured_files).drop("modified_at"), make_detector, decode
    )
    with cached(count_vehicles(detections, threshold)) as vehicle_counts:
        topic.publish(
            encode_messages(filter_accepted(vehicle_counts), "traffic"), label
        )
        rejects_table.upsert(filter_rejected(vehicle_counts), new_generation())


def publish_detections(
    detections: DataFrame,
    topic: Topic,
    threshold: float = DEFAULT_THRESHOLD,
    label: str | None = None,
) -> None:
    """Publish one traffic message per frame of logged detections."""
    topic.publish(
        encode_messages(detections_to_readings(detections, threshold), "traffic"), label
    )


def publish_weather(
    responses: DataFrame, topic: Topic, label: str | None = None
) -> None:
    """Publish one weather message per valid weather service response."""
    topic.publish(encode_messages(flatten_weather(responses), "weather"), label)


def poll_weather(
    sites: DataFrame,
    service: WeatherService,
    schedule: PollSchedule,
    topic: Topic,
    label: str | None = None,
) -> None:
    """Poll the weather service for every site and publish the responses."""
    publish_weather(
        lookup_weather(sites, service, schedule).withColumnRenamed(
            "polled_at", "fetched_at"
        ),
        topic,
        label,
    )
