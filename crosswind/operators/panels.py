"""Queries for the dashboard panels. Each function covers all streets unless one is specified."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, try_divide

from crosswind.feeds import get_feed
from crosswind.functions import clock
from crosswind.functions.columns import sum_columns
from crosswind.functions.display import period_label, round_stored_float, title_case
from crosswind.functions.statistics import partial_mean_aggregates, pooled_mean
from crosswind.operators.readings import filter_by_street, drop_null_keys
from crosswind.operators.sites import filter_by_display_name
from crosswind.schemas import VEHICLE_MEANS, VEHICLES

LOOK_BACK = timedelta(minutes=10)

_TREND_MEASURES = {
    "traffic": VEHICLE_MEANS,
    "weather": ("avg_temperature", "avg_humidex", "avg_heat_index"),
}


def vehicle_counts(readings: DataFrame, street: str | None = None) -> DataFrame:
    """Select the street, timestamp and five vehicle counts from live traffic rows."""
    return filter_by_street(readings, street).select(
        "street", "execution_time", *VEHICLES
    )


def filter_recent(
    readings: DataFrame, as_of: datetime | None = None, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Keep readings at most ``look_back`` older than ``as_of``, which defaults to the latest timestamp of any street.

    Readings later than ``as_of`` are kept, because sensor clocks can run ahead.
    """
    reference_time = (
        clock.timestamp_ntz_literal(as_of)
        if as_of
        else drop_null_keys(readings).select(F.max("execution_time")).scalar()
    )
    return readings.filter(col("execution_time") >= reference_time - lit(look_back))


def weather_cards(latest_readings: DataFrame, street: str | None = None) -> DataFrame:
    """Format each street's latest live weather row for display, and include the unrounded ``exact_temperature``."""
    return filter_by_street(latest_readings, street).select(
        "street",
        "execution_time",
        title_case("weather_description").alias("description"),
        round_stored_float("temperature", 2).alias("temperature"),
        col("humidity").cast("double"),
        "wind_direction",
        round_stored_float("wind_speed", 1).alias("wind_speed"),
        *[
            round_stored_float(column, 2).alias(column)
            for column in ("pressure", "humidex", "heat_index")
        ],
        col("temperature").alias("exact_temperature"),
    )


def vehicle_sums(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute partial aggregates of live rows for :func:`merge_vehicle_sums`, by street and any ``group_cols``."""
    return readings.groupBy("street", *group_cols).agg(
        *partial_mean_aggregates(*VEHICLES), F.max("execution_time").alias("last_time")
    )


def merge_vehicle_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`vehicle_sums` into the total and mean of each vehicle count per street."""
    return partial_sums.groupBy("street").agg(
        *[
            coalesce(F.sum(f"{vehicle}_sum"), lit(0)).alias(vehicle)
            for vehicle in VEHICLES
        ],
        *[pooled_mean(vehicle).alias(f"avg_{vehicle}") for vehicle in VEHICLES],
        F.max("last_time").alias("last_time"),
    )


def vehicle_statistics(readings: DataFrame) -> DataFrame:
    """Compute per-street vehicle totals and means for the pie and bar charts in a single scan of the live table."""
    return merge_vehicle_sums(vehicle_sums(readings))


def vehicle_mix(statistics: DataFrame, street: str | None = None) -> DataFrame:
    """Return pie chart data from :func:`vehicle_statistics`: total and share (null if no vehicles) per vehicle type."""
    streets = filter_by_street(statistics, street).withColumn(
        "all_vehicles", sum_columns(map(col, VEHICLES))
    )
    totals = streets.unpivot(
        ["street", "all_vehicles"], list(VEHICLES), "vehicle", "total"
    )
    return totals.select(
        "street", "vehicle", "total", try_divide("total", "all_vehicles").alias("share")
    )


def street_comparison(statistics: DataFrame) -> DataFrame:
    """Return bar chart data from :func:`vehicle_statistics`: each street's mean count per vehicle type."""
    return statistics.select("street", *[f"avg_{vehicle}" for vehicle in VEHICLES])


def rollup_history(
    rollups: DataFrame, sites: DataFrame, feed: str, display_name: str | None = None
) -> DataFrame:
    """Return the rollup rows for the streets in ``sites``, with the display name and a date-typed ``rollup_date``."""
    return rollups.join(filter_by_display_name(sites, display_name), "street").select(
        "street",
        "display_name",
        clock.stored_date().alias("rollup_date"),
        "part_of_day",
        "day_of_week",
        *get_feed(feed).measures,
    )


def rollup_trend(rollups: DataFrame, feed: str, street: str | None = None) -> DataFrame:
    """Return trend chart means, labelled and numbered chronologically. A street has at most four rollups per day."""
    street_window = Window.partitionBy("street").orderBy(
        "rollup_date", clock.part_of_day_order()
    )
    with_date = filter_by_street(rollups, street).withColumn(
        "rollup_date", clock.stored_date()
    )
    return with_date.select(
        "street",
        "rollup_date",
        "part_of_day",
        period_label("part_of_day", "rollup_date").alias("period_label"),
        row_number().over(street_window).alias("period_number"),
        *[
            col(measure).cast("double")
            for measure in _TREND_MEASURES[get_feed(feed).name]
        ],
    )
