"""Serving-layer queries for the dashboard. Each returns all streets unless given a street or display name."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswind.analytics.traffic_patterns import merge_traffic_history
from crosswind.feeds import FEEDS
from crosswind.jobs.dashboard import refresh_dashboard
from crosswind.jobs.end_to_end import run_day
from crosswind.jobs.maintenance import load_live_table, load_rollup_table
from crosswind.operators import panels
from crosswind.operators.enrich import enrich_weather
from crosswind.operators.messages import accepted_readings
from crosswind.operators.readings import (
    to_live_rows,
    filter_by_street,
    live_rows,
    latest_per_street,
)
from crosswind.operators.rollups import roll_up
from crosswind.operators.sites import with_site
from crosswind.parallel import run_concurrently
from crosswind.plans import batch, inputs
from crosswind.sources.tables import read_table
from crosswind.sources.warehouse import Warehouse

# Default date: the day covered by the detection and response logs.
LOGGED_DAY = date(2025, 1, 8)


def site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every traffic reading with its site's display name and coordinates, if the site is listed."""
    readings = inputs.traffic(spark, data_dir).select("seq", "street", "execution_time")
    return with_site(
        readings, inputs.sites(spark, data_dir), "display_name", "lat", "lon"
    )


def live_traffic(
    spark: SparkSession, data_dir: str, street: str | None = None
) -> DataFrame:
    """Return the last-written vehicle counts for each street and second."""
    return panels.vehicle_counts(live_rows(inputs.traffic(spark, data_dir)), street)


def live_weather(
    spark: SparkSession, data_dir: str, street: str | None = None
) -> DataFrame:
    """Return the last-written weather reading for each street and second, with all live table columns."""
    return to_live_rows(
        live_rows(filter_by_street(inputs.weather(spark, data_dir), street)), "weather"
    ).drop("seq")


def latest_weather(
    spark: SparkSession, data_dir: str, street: str | None = None
) -> DataFrame:
    """Build each street's weather card from its latest reading."""
    latest_readings = to_live_rows(
        latest_per_street(inputs.weather(spark, data_dir)), "weather"
    )
    return panels.weather_cards(latest_readings, street).drop("exact_temperature")


def recent_traffic(
    spark: SparkSession,
    data_dir: str,
    street: str | None = None,
    as_of: datetime | None = None,
    look_back: timedelta = panels.LOOK_BACK,
) -> DataFrame:
    """Return live vehicle counts for the ``look_back`` window before ``as_of`` (default: the latest reading overall)."""
    return panels.vehicle_counts(
        live_rows(
            panels.filter_recent(inputs.traffic(spark, data_dir), as_of, look_back)
        ),
        street,
    )


def vehicle_mix(
    spark: SparkSession, data_dir: str, street: str | None = None
) -> DataFrame:
    """Return each vehicle type's total and share per street."""
    return panels.vehicle_mix(
        panels.vehicle_statistics(live_traffic(spark, data_dir)), street
    )


def street_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean count of each vehicle type per street."""
    return panels.street_comparison(
        panels.vehicle_statistics(live_traffic(spark, data_dir))
    )


def traffic_history(
    spark: SparkSession, data_dir: str, display_name: str | None = None
) -> DataFrame:
    """Return the stored traffic rollups for the listed sites."""
    return panels.rollup_history(
        batch.traffic_rollup(spark, data_dir),
        inputs.sites(spark, data_dir),
        "traffic",
        display_name,
    )


def weather_history(
    spark: SparkSession, data_dir: str, display_name: str | None = None
) -> DataFrame:
    """Return the stored weather rollups for the listed sites."""
    return panels.rollup_history(
        batch.weather_rollup(spark, data_dir),
        inputs.sites(spark, data_dir),
        "weather",
        display_name,
    )


def traffic_trend(
    spark: SparkSession, data_dir: str, street: str | None = None
) -> DataFrame:
    """Return mean vehicle counts per date and part of day, numbered chronologically."""
    return panels.rollup_trend(
        roll_up(inputs.traffic(spark, data_dir), "traffic"), "traffic", street
    )


def weather_trend(
    spark: SparkSession, data_dir: str, street: str | None = None
) -> DataFrame:
    """Return mean temperature, humidex and heat index per date and part of day, numbered chronologically."""
    return panels.rollup_trend(
        roll_up(enrich_weather(inputs.weather(spark, data_dir)), "weather"),
        "weather",
        street,
    )


def merged_serving_view(
    spark: SparkSession, data_dir: str, cut_over: date = batch.FIRST_RETAINED_DAY
) -> DataFrame:
    """Return a continuous traffic history: archived rows before ``cut_over`` and live rows from then on."""
    live = live_rows(
        accepted_readings(inputs.topic(spark, data_dir, "traffic").read(), "traffic")
    )
    return merge_traffic_history(inputs.traffic(spark, data_dir), live, cut_over)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, display_name: str | None = None
) -> DataFrame:
    """Load the four serving tables, write all six panels from them, and return a summary per site."""
    warehouse = Warehouse.temporary(spark)
    load_jobs = [
        partial(loader, readings, feed, warehouse)
        for feed, readings in inputs.read_feed_tables(
            spark, data_dir, "readings"
        ).items()
        for loader in (load_live_table, load_rollup_table)
    ]
    run_concurrently(spark, load_jobs)
    return refresh_dashboard(
        inputs.sites(spark, data_dir),
        warehouse,
        f"{warehouse.root}/panels",
        display_name,
    )


def sensors_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    day: date = LOGGED_DAY,
    as_of: datetime | None = None,
    street: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline on one day's logged detections and responses, and return a summary per site."""
    warehouse = Warehouse.temporary(spark)
    input_tables = (
        read_table(spark, data_dir, name)
        for name in ("sites", "frame_detections", "weather_responses")
    )
    topics = {feed: warehouse.folder_topic(feed) for feed in FEEDS}
    summary = run_day(
        *input_tables, topics, day, warehouse, f"{warehouse.root}/panels", as_of, street
    )

    def compute_peak(feed: str, measure: str, output_col: str) -> DataFrame:
        return (
            warehouse.rollup(feed)
            .read()
            .groupBy("street")
            .agg(F.max(measure).alias(output_col))
        )

    return (
        summary.select(
            "street",
            "weather_time",
            "temperature",
            "recent_rows",
            "vehicle_total",
            "mean_car",
        )
        .join(
            compute_peak("traffic", "car_per_observation", "peak_car"), "street", "left"
        )
        .join(
            compute_peak("weather", "avg_temperature", "peak_temperature"),
            "street",
            "left",
        )
    )
