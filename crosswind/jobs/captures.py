"""Exactly-once publishing of captures from cameras that repeatedly overwrite the same files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, substring_index

from crosswind.functions.boxes import DEFAULT_THRESHOLD
from crosswind.operators.detection import count_vehicles, detect_objects
from crosswind.operators.frames import select_captures
from crosswind.operators.messages import filter_accepted, encode_messages
from crosswind.operators.readings import collect_distinct_dates
from crosswind.schemas import READING_KEY, TRAFFIC_READING, TableLayout
from crosswind.sources.keyed import ParquetTable, new_generation
from crosswind.sources.scratch import cached
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.vision.detectors import Detector
from crosswind.vision.png import Decoder, decode_grey_png

MAX_BROADCAST_CAPTURES = 200_000

CAPTURES = TableLayout(
    "captures",
    {
        "file": "string",
        "modified_at": "timestamp_ntz",
        **TRAFFIC_READING,
        "reject_reason": "string",
    },
    key=("modified_at", "file"),
    key_date="modified_at",
)


@dataclass(frozen=True)
class CapturePublisher:
    """Publishes captures, deduplicated by modification time and file path (or file name, with ``one_folder``).

    The :data:`CAPTURES` table acts as an outbox: new captures are first stored with their counts or reject reason, and
    then published from there. A failure between the two steps loses no data, even if the file is overwritten.
    """

    topic: Topic
    warehouse: Warehouse
    make_detector: Callable[[], Detector]
    decode: Decoder = decode_grey_png
    threshold: float = DEFAULT_THRESHOLD
    one_folder: bool = False

    def publish(
        self,
        read_files: Callable[[datetime | None], DataFrame],
        batch_id: int,
        label: str,
        compact: bool,
    ) -> None:
        """Publish the new captures from ``read_files``, which may skip files older than the timestamp passed to it."""
        outbox = self.warehouse.table(CAPTURES)
        if compact:
            outbox.compact()
        self._enter_new(read_files, outbox, batch_id)

        # Each attempt at a batch may have found different files, so publish each under its own label.
        batch_captures = outbox.versions().filter(col("generation") == batch_id)
        for (attempt,) in sorted(batch_captures.select("seq").distinct().collect()):
            readings = filter_accepted(batch_captures.filter(col("seq") == attempt))
            sorted_readings = readings.repartition(*READING_KEY).sortWithinPartitions(
                "modified_at", "file"
            )
            self.topic.publish(
                encode_messages(sorted_readings.select(*TRAFFIC_READING), "traffic"),
                f"{label}-{attempt}",
            )

    def _enter_new(
        self,
        read_files: Callable[[datetime | None], DataFrame],
        outbox: ParquetTable,
        batch_id: int,
    ) -> None:
        file_key = (
            substring_index("file_path", "/", -1)
            if self.one_folder
            else col("file_path")
        )
        grouped = select_captures(read_files(None)).groupBy(
            file_key.alias("file"), "modified_at", "execution_time"
        )
        with cached(grouped.agg(F.min("file_path").alias("file_path"))) as listing:
            new_captures = listing.join(
                outbox.versions(collect_distinct_dates(listing)),
                list(CAPTURES.key),
                "left_anti",
            )
            count, min_modified_at = new_captures.agg(
                F.count("*"), F.min("modified_at")
            ).first()
            if not count:
                return
            capture_keys = (
                broadcast(new_captures)
                if count <= MAX_BROADCAST_CAPTURES
                else new_captures
            )
            images = select_captures(read_files(min_modified_at)).join(
                capture_keys, ["file_path", "modified_at", "execution_time"]
            )
            vehicle_counts = count_vehicles(
                detect_objects(images, self.make_detector, self.decode), self.threshold
            )
            outbox.upsert(
                vehicle_counts.withColumn("seq", lit(new_generation())), batch_id
            )
