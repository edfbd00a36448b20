"""Health and data quality checks for the feeds, cameras and stored data."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from crosswind.analytics import cameras, feed_health, street_names, weather_service
from crosswind.functions.clock import local_time
from crosswind.operators.panels import LOOK_BACK
from crosswind.operators.readings import filter_by_street
from crosswind.plans import inputs
from crosswind.sources.tables import read_table
from crosswind.vision.detectors import PatchDetector

# Default time zone and reference time: the zone of the stored readings, just before their last day ends.
READINGS_TIMEZONE = "Asia/Ho_Chi_Minh"
END_OF_READINGS = datetime(2025, 1, 5, 16, 59, 58, 500_000, timezone.utc)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, missing-key, duplicate, incomplete and valid messages per topic and arrival hour."""
    return feed_health.compute_message_quality(
        inputs.read_feed_tables(spark, data_dir, "messages")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each street's message latency and how many messages a daily run at midnight would miss."""
    return feed_health.summarize_late_arrivals(
        inputs.read_feed_tables(spark, data_dir, "messages")
    )


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the live table and the lake for the same traffic messages."""
    return feed_health.reconcile_layers(read_table(spark, data_dir, "traffic_messages"))


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sites with no readings, unknown streets, and the hours covered by each feed."""
    return feed_health.compute_site_coverage(
        inputs.sites(spark, data_dir),
        **inputs.read_feed_tables(spark, data_dir, "readings"),
    )


def site_freshness(
    spark: SparkSession,
    data_dir: str,
    instant: datetime | None = END_OF_READINGS,
    zone: str = READINGS_TIMEZONE,
    look_back: timedelta = LOOK_BACK,
    street: str | None = None,
) -> DataFrame:
    """Check the freshness of each site's feeds as of ``instant`` (now if None) in time zone ``zone``."""
    sites = filter_by_street(inputs.sites(spark, data_dir), street)
    readings = inputs.read_feed_tables(spark, data_dir, "readings")
    return feed_health.site_freshness(
        sites, readings, local_time(zone, instant), look_back
    )


def misspelled_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely site for each street that appears in the feeds but not in the sites table."""
    return street_names.suggest_sites(site_coverage(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in each street's feed, relative to its own polling interval."""
    return feed_health.detect_feed_outages(
        inputs.read_feed_tables(spark, data_dir, "readings")
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct streets and readings per feed, by day and overall."""
    return feed_health.estimate_feed_cardinality(
        inputs.read_feed_tables(spark, data_dir, "readings")
    )


def weather_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather service call outcomes per hour, including the number of streets with no weather data."""
    return weather_service.summarize_call_outcomes(
        read_table(spark, data_dir, "weather_responses")
    )


def implausible_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rollup periods with physically impossible values, and how much those values bias the period's mean."""
    return weather_service.summarize_implausible_values(inputs.weather(spark, data_dir))


def camera_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable, stale, empty and usable frames per camera, including cameras with no frames."""
    captured_files = read_table(spark, data_dir, "camera_frames")
    return cameras.compute_camera_health(
        captured_files, inputs.sites(spark, data_dir), PatchDetector
    )


def frozen_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a camera kept reporting identical counts."""
    return cameras.detect_frozen_cameras(inputs.traffic(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and density classes across detector confidence thresholds."""
    return cameras.sweep_confidence_thresholds(
        read_table(spark, data_dir, "frame_detections")
    )
