"""Predict congestion and rain probabilities for each street-hour from a given date onwards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lag,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from crosswind.functions import clock
from crosswind.functions.traffic import HIGH_DENSITY
from crosswind.functions.weather import is_wet
from crosswind.models.learning import fit_logistic
from crosswind.operators.readings import scores
from crosswind.operators.rollups import aggregate_by_hour
from crosswind.sources.scratch import materialize

# Prior strength: the number of street-hours at which an observed rate has the same weight as its coarser prior.
_PRIOR_CELLS = 4.0

# Decay factor applied to the weight of a street's last weather report for each further hour without one.
_DECAY_PER_HOUR = 0.5


def _smoothed_rate(positives: Column, total: Column, prior: Column) -> Column:
    return (coalesce(positives, lit(0)) + _PRIOR_CELLS * prior) / (
        coalesce(total, lit(0)) + _PRIOR_CELLS
    )


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)


def _base_rates(train_df: DataFrame, label: str) -> tuple[Column, Column]:
    """Return the positive label rate (null without training rows) and a Laplace-smoothed rate that is never 0 or 1."""
    positives, total = train_df.agg(count_if(label), count("*")).first()
    return lit(positives / total if total else None).cast("double"), lit(
        (positives + 1) / (total + 2)
    )


def congestion_risk(traffic: DataFrame, train_before: date) -> DataFrame:
    """Predict the day-ahead probability that a street has a high-density reading in a given hour.

    The citywide rate per hour of day and day type (weekday or weekend) is estimated from the training data. Its odds
    are scaled by the street's historical odds ratio, and the result is the prior for the street's own rate at that
    hour. Street-level rates use earlier dates only.
    """
    congested = (F.max("score") >= HIGH_DENSITY).alias("congested")
    slot_cols = {
        "hour_of_day": hour("hour_start"),
        "weekend": clock.is_weekend("hour_start"),
    }
    hourly = materialize(aggregate_by_hour(scores(traffic), congested)).withColumns(
        slot_cols
    )
    is_train = clock.date_of("hour_start") < str(train_before)
    base_rate, global_rate = _base_rates(hourly.filter(is_train), "congested")

    positives = count_if("congested")
    total = count("*")
    # The citywide rates have at most 48 rows, so they are safe to broadcast.
    city_rates = (
        hourly.filter(is_train)
        .groupBy(*slot_cols)
        .agg(_smoothed_rate(positives, total, global_rate).alias("city_rate"))
    )

    def historical_rate(prior: Column, *partition_cols: str) -> Column:
        date_window = Window.partitionBy("street", *partition_cols).orderBy(
            unix_date(clock.date_of("hour_start"))
        )
        history_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
        return _smoothed_rate(
            positives.over(history_window), total.over(history_window), prior
        )

    with_rates = hourly.join(broadcast(city_rates), list(slot_cols), "left").withColumn(
        "street_rate", historical_rate(global_rate)
    )
    odds = (
        _odds(coalesce("city_rate", global_rate))
        * _odds(col("street_rate"))
        / _odds(global_rate)
    )
    probability = historical_rate(
        historical_rate(odds / (1 + odds), "hour_of_day"), *slot_cols
    )
    return (
        with_rates.withColumn("probability", probability)
        .filter(~is_train)
        .select(
            "street",
            "hour_start",
            "congested",
            base_rate.alias("base_rate"),
            "probability",
        )
    )


def rain_nowcast(weather: DataFrame, train_before: date) -> DataFrame:
    """Predict the probability that a street reports rain in an hour, using data available at the start of that hour.

    Fits a logistic regression on the street's last report, decayed by age, and the fraction of all streets that were
    wet at the end of the previous hour.
    """
    sort_key = struct("execution_time", "seq")
    reports = weather.filter(col("weather_main").isNotNull()).withColumn(
        "wet", is_wet()
    )
    hourly = materialize(
        aggregate_by_hour(
            reports,
            F.max("wet").alias("wet"),
            max_by("wet", sort_key).cast("double").alias("ended_wet"),
            max_by("humidity", sort_key).alias("humidity"),
        )
    )
    city_rates = hourly.groupBy((col("hour") + 1).alias("hour")).agg(
        avg("ended_wet").alias("city_wet")
    )

    street_window = Window.partitionBy("street").orderBy("hour")
    decay_weight = F.pow(
        _DECAY_PER_HOUR, col("hour") - lag("hour").over(street_window) - 1
    )
    scaled_humidity = when(
        col("humidity").between(0, 100), col("humidity") / 100
    ).otherwise(0.5)
    features = {
        "freshness": decay_weight,
        "was_wet": decay_weight * lag(col("wet").cast("double")).over(street_window),
        "still_wet": decay_weight * lag("ended_wet").over(street_window),
        "dampness": decay_weight * lag(scaled_humidity).over(street_window),
        "city_wet": col("city_wet"),
    }
    examples = materialize(
        hourly.join(city_rates, "hour", "left")
        .withColumns(features)
        .fillna(0.0, list(features))
    )

    is_train = clock.date_of("hour_start") < str(train_before)
    base_rate, global_rate = _base_rates(examples.filter(is_train), "wet")
    probability = fit_logistic(
        examples.filter(is_train), list(features), col("wet"), fallback=global_rate
    )
    return examples.filter(~is_train).select(
        "street",
        "hour_start",
        "wet",
        base_rate.alias("base_rate"),
        probability.alias("probability"),
    )
