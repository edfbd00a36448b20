"""Availability and data quality checks for the weather service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from crosswind.functions import clock
from crosswind.operators.enrich import enrich_weather
from crosswind.operators.polling import HTTP_OK, with_parsed_body
from crosswind.operators.rollups import aggregate_by_period

# Slightly wider than the recorded surface extremes, in Celsius, hPa, percent and m/s.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "pressure": (850, 1100),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
}

_TOO_MANY_REQUESTS = 429
_OUTCOMES = ("unanswered", "throttled", "failed", "unreadable", "usable")


def summarize_call_outcomes(responses: DataFrame) -> DataFrame:
    """Return hourly counts of API calls by outcome, streets requested, and streets with no usable response."""
    status = col("http_status")
    outcome = (
        when(status.isNull(), "unanswered")
        .when(status == _TOO_MANY_REQUESTS, "throttled")
        .when(status != HTTP_OK, "failed")
        .when(col("body").isNull(), "unreadable")
        .otherwise("usable")
    )
    calls = with_parsed_body(
        responses.filter(col("fetched_at").isNotNull())
    ).withColumn("outcome", outcome)
    counts_by_street = calls.groupBy(
        clock.slot_number(clock.HOUR, "fetched_at").alias("hour"), "street"
    ).agg(
        count("*").alias("calls"),
        *[count_if(col("outcome") == name).alias(name) for name in _OUTCOMES],
    )
    return counts_by_street.groupBy(
        clock.slot_start(clock.HOUR, "hour").alias("hour_start")
    ).agg(
        *[F.sum(name).alias(name) for name in ("calls", *_OUTCOMES)],
        count("street").alias("streets_asked"),
        count(when(col("usable") == 0, col("street"))).alias("streets_unserved"),
    )


def summarize_implausible_values(readings: DataFrame) -> DataFrame:
    """Count out-of-range values per affected street, period and measure, and compute the mean with and without them.

    The rollups include out-of-range values, so ``stored_mean`` is what the dashboard shows.
    """

    def build_range_check(measure: str) -> Column:
        in_range = col(measure).between(*PLAUSIBLE_RANGES[measure])
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("observations"),
            count_if(~in_range).alias("implausible"),
            avg(measure).alias("stored_mean"),
            avg(when(in_range, col(measure))).alias("plausible_mean"),
        )

    periods = aggregate_by_period(
        enrich_weather(readings),
        array(*map(build_range_check, PLAUSIBLE_RANGES)).alias("checks"),
    )
    return periods.select(
        "street", "rollup_date", "part_of_day", inline("checks")
    ).filter(col("implausible") > 0)
