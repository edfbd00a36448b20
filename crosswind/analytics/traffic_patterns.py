"""Traffic patterns by time and street. As in the rollups, all keyed readings are counted, including duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    hour,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from crosswind.functions import clock
from crosswind.functions.statistics import partial_mean_aggregates, pooled_mean
from crosswind.operators.readings import scores
from crosswind.operators.rollups import aggregate_by_hour, aggregate_by_period, roll_up
from crosswind.operators.sites import with_site
from crosswind.schemas import VEHICLE_MEANS, VEHICLES


def merge_traffic_history(
    archived: DataFrame, live: DataFrame, cut_over: date
) -> DataFrame:
    """Return mean counts per street and period, using archived rows before ``cut_over`` and live rows from then on."""

    def aggregate_layer(name: str, readings: DataFrame) -> DataFrame:
        return roll_up(readings, "traffic", count("*").alias("observations")).select(
            "street",
            "rollup_date",
            "part_of_day",
            lit(name).alias("layer"),
            "observations",
            *VEHICLE_MEANS,
        )

    is_archived = clock.date_of() < str(cut_over)
    return aggregate_layer("batch", archived.filter(is_archived)).unionByName(
        aggregate_layer("live", live.filter(~is_archived))
    )


def compute_weekly_profile(traffic: DataFrame) -> DataFrame:
    """Compute mean counts per street, weekday and part of day, with ``all`` subtotals over weekday, part or both."""
    periods = aggregate_by_period(
        traffic, count("*").alias("rows"), *partial_mean_aggregates(*VEHICLES)
    )
    street = "street"
    weekday = "day_of_week"
    part = "part_of_day"
    return (
        periods.withColumn(weekday, clock.day_of_week("rollup_date"))
        .groupingSets(
            [[street, weekday, part], [street, weekday], [street, part], [street]],
            street,
            weekday,
            part,
        )
        .agg(
            F.sum("rows").alias("observations"),
            count_distinct("rollup_date").alias("days"),
            *[
                pooled_mean(vehicle).alias(mean_col)
                for vehicle, mean_col in zip(VEHICLES, VEHICLE_MEANS, strict=True)
            ],
        )
        .fillna("all", [weekday, part])
    )


def find_daily_peak_hours(traffic: DataFrame) -> DataFrame:
    """Find each street's daily peak hour by mean score (earliest on ties) and compare it with the daily mean."""
    hourly_scores = aggregate_by_hour(
        scores(traffic),
        avg("score").alias("mean_score"),
        *partial_mean_aggregates("score"),
    )
    return hourly_scores.groupBy(
        "street", clock.date_of("hour_start").alias("reading_date")
    ).agg(
        max_by(hour("hour_start"), struct("mean_score", -col("hour"))).alias(
            "peak_hour"
        ),
        F.max("mean_score").alias("peak_score"),
        pooled_mean("score").alias("day_score"),
        try_divide(F.max("mean_score"), pooled_mean("score")).alias("peak_ratio"),
        count("*").cast("int").alias("hours_observed"),
    )


def rank_busiest_streets(
    traffic: DataFrame, sites: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` streets by mean score per period. Each task sends only its local top N to the ranking."""
    periods = aggregate_by_period(
        scores(traffic),
        avg("score").alias("mean_score"),
        count("*").alias("observations"),
    )
    rank_window = Window.partitionBy("rollup_date", "part_of_day").orderBy(
        desc("mean_score"), "street"
    )
    top_streets = periods.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return with_site(top_streets, sites, "display_name").select(
        "rollup_date",
        "part_of_day",
        "place",
        "street",
        "display_name",
        "mean_score",
        "observations",
    )


def compare_week_over_week(traffic: DataFrame) -> DataFrame:
    """Compare each period's mean score with that of the same street and part of day exactly seven days earlier."""
    periods = aggregate_by_period(scores(traffic), avg("score").alias("mean_score"))
    previous_week_window = (
        Window.partitionBy("street", "part_of_day")
        .orderBy(unix_date("rollup_date"))
        .rangeBetween(-7, -7)
    )
    with_previous_score = periods.withColumn(
        "previous_score", F.max("mean_score").over(previous_week_window)
    )
    return with_previous_score.withColumn(
        "ratio", try_divide("mean_score", "previous_score")
    )


def compute_density_quantiles(traffic: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the p50, p85 and p95 scores per street and part of day, with relative rank error ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
    estimates = percentile_approx("score", list(quantiles.values()), accuracy)
    return (
        scores(traffic)
        .groupBy("street", clock.part_of_day().alias("part_of_day"))
        .agg(
            count("*").alias("observations"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
