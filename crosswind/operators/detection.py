"""Run object detection on camera frames and count the detected objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from crosswind.functions.boxes import (
    DEFAULT_THRESHOLD,
    class_counts,
    class_label,
    filter_boxes_by_confidence,
)
from crosswind.functions.clock import whole_seconds
from crosswind.schemas import BOXES, to_ddl
from crosswind.vision.detectors import Detector
from crosswind.vision.png import Decoder, UnreadableImageError, decode_grey_png


def detect_objects(
    frames: DataFrame,
    make_detector: Callable[[], Detector],
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Replace each frame's ``file_bytes`` with its detected ``boxes``, in the same task that read the frame.

    ``make_detector`` is called once per task, so a model is loaded once and never serialized. A frame for which
    ``decode`` raises :class:`UnreadableImageError` gets null boxes and a ``reject_reason``. Detector errors fail the
    job, because they would affect every frame.
    """
    passthrough_types = {
        name: dtype for name, dtype in frames.dtypes if name != "file_bytes"
    }
    boxes_type = pa.list_(
        pa.struct([("class_id", pa.int32()), ("confidence", pa.float64())])
    )

    def detect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = make_detector()
        for batch in batches:
            boxes = [None] * len(batch)
            reject_reasons = [None] * len(batch)
            for index, content in enumerate(batch["file_bytes"]):
                try:
                    boxes[index] = detector(decode(content.as_py()))
                except UnreadableImageError as exc:
                    reject_reasons[index] = str(exc)
            yield (
                batch.drop_columns("file_bytes")
                .append_column("boxes", pa.array(boxes, boxes_type))
                .append_column("reject_reason", pa.array(reject_reasons, pa.string()))
            )

    return frames.mapInArrow(
        detect_partition,
        to_ddl({**passthrough_types, "boxes": BOXES, "reject_reason": "string"}),
    )


def label_detections(detections: DataFrame) -> DataFrame:
    """Explode to one row per box and add its class label. A frame without boxes keeps one row with null box columns."""
    box = col("box")
    exploded = detections.select(
        "*", posexplode_outer("boxes").alias("box_number", "box")
    )
    return exploded.withColumns(
        {
            "class_id": box["class_id"],
            "label": class_label(box["class_id"]),
            "confidence": box["confidence"],
        }
    ).drop("boxes", "box")


def count_vehicles(
    detections: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace each frame's ``boxes`` with the seven object counts, without a shuffle. An empty frame yields zeros."""
    with_class_ids = detections.withColumn(
        "_class_ids", filter_boxes_by_confidence("boxes", threshold)["class_id"]
    )
    return with_class_ids.withColumns(class_counts("_class_ids")).drop(
        "boxes", "_class_ids"
    )


def detections_to_readings(
    detections: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert logged detections to traffic readings, with the capture time as timestamp and the frame id as ``seq``."""
    timestamped = detections.select(
        col("frame_id").alias("seq"),
        "street",
        whole_seconds("captured_at").alias("execution_time"),
        "boxes",
    )
    return count_vehicles(timestamped, threshold)
