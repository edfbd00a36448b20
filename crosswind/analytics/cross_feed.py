"""Traffic set against weather. But for the first, these reports reduce both feeds to street-hours before joining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from crosswind.functions import clock
from crosswind.functions.statistics import (
    correlation,
    partial_mean_aggregates,
    pooled_mean,
)
from crosswind.functions.traffic import riders
from crosswind.functions.weather import HOT_THRESHOLD, is_wet, kelvin_to_celsius
from crosswind.operators.enrich import enrich_weather
from crosswind.operators.panels import vehicle_counts
from crosswind.operators.readings import live_rows
from crosswind.operators.rollups import (
    aggregate_by_hour,
    aggregate_by_slot,
    hourly_scores,
)
from crosswind.operators.sequences import as_of_join
from crosswind.schemas import VEHICLES

_STREET_HOUR_KEYS = ["street", "hour"]


def join_traffic_with_weather(
    traffic: DataFrame, weather: DataFrame, max_age: int = clock.HOUR
) -> DataFrame:
    """Left as-of join live traffic rows to their street's latest weather reading, at most ``max_age`` seconds old."""
    conditions = live_rows(weather).select(
        "street", "execution_time", "weather_main", "temperature", "humidity"
    )
    return as_of_join(
        vehicle_counts(live_rows(traffic)), conditions, max_age, "weather"
    ).select(
        "street",
        "execution_time",
        *VEHICLES,
        col("weather.execution_time").alias("weather_time"),
        "weather.weather_main",
        kelvin_to_celsius("weather.temperature").alias("temperature"),
        col("weather.humidity").cast("double").alias("humidity"),
    )


def compute_rain_effect(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each vehicle type's mean count in wet and dry hours. An hour is wet if any of its readings is wet."""
    wet_flags = aggregate_by_slot(
        weather.filter(col("weather_main").isNotNull()),
        clock.HOUR,
        "hour",
        F.max(is_wet()).alias("wet"),
    )
    hourly = aggregate_by_hour(traffic, *partial_mean_aggregates(*VEHICLES)).join(
        wet_flags, _STREET_HOUR_KEYS
    )

    def build_vehicle_stats(vehicle: str) -> Column:
        row_counts, means = [], []
        for label, predicate in (("wet", col("wet")), ("dry", ~col("wet"))):
            count = F.sum(when(predicate, col(f"{vehicle}_count")).otherwise(0))
            row_counts.append(count.alias(f"{label}_rows"))
            means.append(
                try_divide(F.sum(when(predicate, col(f"{vehicle}_sum"))), count).alias(
                    f"{label}_mean"
                )
            )
        return struct(lit(vehicle).alias("vehicle"), *row_counts, *means)

    return (
        hourly.groupBy("street", clock.part_of_day("hour_start").alias("part_of_day"))
        .agg(array(*map(build_vehicle_stats, VEHICLES)).alias("vehicles"))
        .select("street", "part_of_day", inline("vehicles"))
        .withColumn("ratio", try_divide("wet_mean", "dry_mean"))
    )


def compute_weather_correlation(
    traffic: DataFrame, weather: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Correlate the hourly mean density score with the hourly mean of each weather measure, per street."""
    measures = ["temperature", "humidity", "pressure", "wind_speed"]
    means = aggregate_by_slot(
        weather,
        clock.HOUR,
        "hour",
        *[avg(measure).alias(measure) for measure in measures],
    )
    return (
        hourly_scores(traffic)
        .join(means, _STREET_HOUR_KEYS)
        .unpivot(["street", "mean_score"], measures, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("street", "measure")
        .agg(
            F.count("*").alias("hours"),
            correlation("mean_score", "value", min_hours).alias("correlation"),
        )
    )


def compute_heat_exposure(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Count hours with a hot reading per street and day, with their peak heat index and mean rider count."""
    hot_readings = enrich_weather(weather).filter(col("temperature") >= HOT_THRESHOLD)
    hot_hours = aggregate_by_hour(hot_readings, F.max("heat_index").alias("heat_index"))
    hourly_riders = aggregate_by_slot(
        traffic.withColumn("riders", riders()),
        clock.HOUR,
        "hour",
        *partial_mean_aggregates("riders"),
    )
    return (
        hot_hours.join(hourly_riders, _STREET_HOUR_KEYS, "left")
        .groupBy("street", clock.date_of("hour_start").alias("reading_date"))
        .agg(
            F.count("*").cast("int").alias("hot_hours"),
            F.max("heat_index").alias("max_heat_index"),
            pooled_mean("riders").alias("riders_per_observation"),
            coalesce(F.sum("riders_count"), lit(0)).alias("traffic_rows"),
        )
    )
