"""Aggregate readings by street and time slot.

These are plain grouped aggregations, so map-side partial aggregation reduces skewed streets before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, call_function, col

from crosswind.feeds import get_feed
from crosswind.functions import clock
from crosswind.operators.readings import drop_null_keys, scores


def aggregate_by_slot(
    readings: DataFrame, slot_seconds: int, slot_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate readings with non-null keys by street and time slot, storing the slot number in ``slot_col``."""
    return (
        drop_null_keys(readings)
        .groupBy("street", clock.slot_number(slot_seconds).alias(slot_col))
        .agg(*aggregates)
    )


def aggregate_by_hour(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by street and clock hour, identified by both its slot number (``hour``) and ``hour_start``."""
    hourly = aggregate_by_slot(readings, clock.HOUR, "hour", *aggregates)
    return hourly.withColumn("hour_start", clock.slot_start(clock.HOUR, "hour"))


def aggregate_by_period(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by street, ``rollup_date`` and ``part_of_day``."""
    periods = aggregate_by_slot(readings, clock.PERIOD, "period", *aggregates)
    period_start = clock.slot_start(clock.PERIOD, "period")
    return periods.select(
        "street",
        clock.date_of(period_start).alias("rollup_date"),
        clock.part_of_day(period_start).alias("part_of_day"),
        *periods.drop("street", "period").columns,
    )


def hourly_scores(traffic: DataFrame) -> DataFrame:
    """Compute ``mean_score`` per street and clock hour."""
    return aggregate_by_hour(scores(traffic), avg("score").alias("mean_score"))


def roll_up(readings: DataFrame, feed: str, *extra_aggregates: Column) -> DataFrame:
    """Compute the feed's rollup measures and any ``extra_aggregates`` per street, date and part of day.

    Weather readings must be enriched first. Means are per observation, not time-weighted, and ignore nulls.
    """
    measures = [
        call_function(agg_function, col(source_col)).alias(output_col)
        for output_col, (agg_function, source_col) in get_feed(feed).measures.items()
    ]
    return aggregate_by_period(readings, *measures, *extra_aggregates).withColumns(
        clock.calendar_columns("rollup_date")
    )
