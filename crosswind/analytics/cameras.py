"""Camera health checks and detector threshold analysis."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from crosswind.functions.boxes import CLASS_IDS, DEFAULT_THRESHOLD
from crosswind.functions.columns import map_lookup
from crosswind.functions.traffic import DENSITY_WEIGHTS, density_score, traffic_density
from crosswind.operators.detection import count_vehicles, detect_objects
from crosswind.operators.frames import select_captures, with_image_hash, with_stale_flag
from crosswind.operators.readings import live_rows
from crosswind.operators.sequences import find_runs
from crosswind.schemas import VEHICLES
from crosswind.sources.scratch import materialize
from crosswind.vision.detectors import Detector
from crosswind.vision.png import Decoder, decode_grey_png


def compute_camera_health(
    captured_files: DataFrame,
    sites: DataFrame,
    detector_factory: Callable[[], Detector],
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Count each camera's captures by first matching status: unreadable, stale, empty (no vehicles), or useful.

    Empty files count as unreadable, and listed sites with no captures get zero counts. Each image is read only
    once for both hashing and object detection.
    """
    captures = with_image_hash(select_captures(captured_files))
    frame_counts = materialize(
        count_vehicles(detect_objects(captures, detector_factory, decode))
    )
    status = (
        when(col("reject_reason").isNotNull(), "unreadable")
        .when(col("stale"), "stale")
        .when(density_score() == 0, "empty")
        .otherwise("useful")
    )
    by_camera = (
        with_stale_flag(frame_counts).withColumn("grade", status).groupBy("street")
    )
    status_counts = by_camera.agg(
        count("*").alias("frames"),
        *[
            count_if(col("grade") == name).alias(name)
            for name in ("unreadable", "stale", "empty", "useful")
        ],
        F.max(when(col("grade") == "useful", col("execution_time"))).alias(
            "last_useful"
        ),
    )
    return status_counts.join(sites.select("street"), "street", "full").fillna(0)


def detect_frozen_cameras(traffic: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of consecutive live rows with the same five vehicle counts, excluding all-zero readings."""
    live = live_rows(traffic).withColumn("score", density_score())
    # Stored counts are never negative, so a positive score means none is null and at least one is non-zero.
    counts = when(col("score") > 0, struct(*VEHICLES))
    return find_runs(live, counts, min_readings).select(
        "street", "start_time", "end_time", "readings", "state.*"
    )


def sweep_confidence_thresholds(
    detections: DataFrame, percentages: Sequence[int] = (5, 10, 15, 25, 40, 60)
) -> DataFrame:
    """Report vehicles per frame and density class changes from the default, per street and confidence threshold.

    All thresholds are evaluated in a single pass over the boxes, with map-side aggregation per frame.
    """
    weights = {
        CLASS_IDS[vehicle]: weight for vehicle, weight in DENSITY_WEIGHTS.items()
    }
    boxes = detections.filter(col("street").isNotNull()).select(
        "frame_id", "street", inline_outer("boxes")
    )

    def weight_if_confident(threshold: float) -> Column:
        return when(col("confidence") > threshold, col("weight"))

    def classify_density(threshold: float) -> Column:
        return traffic_density(coalesce(F.sum(weight_if_confident(threshold)), lit(0)))

    threshold_results = [
        struct(
            lit(percent).alias("threshold_pct"),
            count(weight_if_confident(percent / 100)).alias("vehicles"),
            classify_density(percent / 100).alias("density"),
        )
        for percent in percentages
    ]
    return (
        boxes.withColumn("weight", map_lookup("class_id", weights))
        .groupBy("frame_id", "street")
        .agg(
            classify_density(DEFAULT_THRESHOLD).alias("usual_density"),
            array(*threshold_results).alias("trials"),
        )
        .select("street", "usual_density", inline("trials"))
        .groupBy("street", "threshold_pct")
        .agg(
            count("*").alias("frames"),
            avg("vehicles").alias("vehicles_per_frame"),
            count_if(col("density") == "high").alias("high_frames"),
            count_if(col("density") != col("usual_density")).alias("changed_frames"),
        )
    )
