"""Weather statistics per street."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    sequence,
    struct,
    when,
)

from crosswind.functions import clock, weather
from crosswind.functions.statistics import partial_mean_aggregates, pooled_mean
from crosswind.operators.readings import drop_null_keys, live_rows
from crosswind.operators.rollups import aggregate_by_period, aggregate_by_slot
from crosswind.schemas import TableLayout

TEMPERATURE_SKETCHES = TableLayout(
    "temperature_sketches",
    {
        "street": "string",
        "reading_date": "date",
        "observations": "bigint",
        "sketch": "binary",
    },
    key=("street", "reading_date"),
    key_date="reading_date",
)

# At this size, a KLL sketch has a rank error of about 0.3% and uses at most about 24 kB.
_SKETCH_SIZE = 1000


def _to_celsius_readings(readings: DataFrame) -> DataFrame:
    return drop_null_keys(readings).withColumn(
        "temperature", weather.kelvin_to_celsius("temperature")
    )


def aggregate_by_hour_of_day(readings: DataFrame) -> DataFrame:
    """Return mean temperature, humidity and wind speed, and the most frequent condition, per street and hour of day."""
    measures = ("temperature", "humidity", "wind_speed")
    condition = nullif(weather.normalize_condition(), lit("")).alias("condition")
    condition_stats = (
        _to_celsius_readings(readings)
        .groupBy("street", hour("execution_time").alias("execution_hour"), condition)
        .agg(count("*").alias("rows"), *partial_mean_aggregates(*measures))
    )
    frequency_sort_key = when(
        col("condition").isNotNull(), struct(-col("rows"), "condition")
    )
    return condition_stats.groupBy("street", "execution_hour").agg(
        F.sum("rows").alias("observations"),
        *[pooled_mean(measure).alias(f"avg_{measure}") for measure in measures],
        F.min(frequency_sort_key)["condition"].alias("usual_condition"),
    )


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per street and compass direction. Null bearings are excluded."""
    observations = count("*")
    return (
        drop_null_keys(readings)
        .filter(col("wind_deg").isNotNull())
        .groupBy("street", weather.wind_direction("wind_deg").alias("wind_direction"))
        .agg(
            observations.alias("observations"),
            (
                observations / F.sum(observations).over(Window.partitionBy("street"))
            ).alias("share"),
            avg("wind_speed").alias("avg_wind_speed"),
            F.max("wind_speed").cast("double").alias("max_wind_speed"),
        )
    )


def compare_humidex_methods(readings: DataFrame) -> DataFrame:
    """Compare the stored humidex with one based on a temperature-dependent dew point, per street and period."""
    dew_points = _to_celsius_readings(readings).withColumns(
        {
            "nominal": weather.nominal_dew_point("humidity"),
            "estimated": weather.estimated_dew_point("temperature", "humidity"),
        }
    )
    above_absolute_zero = (col("nominal") > -weather.ZERO_CELSIUS) & (
        col("estimated") > -weather.ZERO_CELSIUS
    )
    humidex_values = dew_points.filter(above_absolute_zero).withColumns(
        {
            "stored": weather.humidex("temperature", "nominal"),
            "restated": weather.humidex("temperature", "estimated"),
        }
    )
    return aggregate_by_period(
        humidex_values,
        count("*").alias("observations"),
        avg("stored").alias("avg_humidex"),
        avg("restated").alias("avg_restated"),
        F.max(F.abs(col("stored") - col("restated"))).alias("max_difference"),
    )


def interpolate_hourly_temperatures(
    readings: DataFrame, max_gap: int = 6 * clock.HOUR
) -> DataFrame:
    """Resample each street's temperature at every hour boundary between its first and last live reading.

    Gaps of up to ``max_gap`` seconds are linearly interpolated. Only the first and last reading of each hour can be
    adjacent to an hour boundary, so each street is pre-aggregated to 24 rows a day before the window sort.
    """
    valid_readings = _to_celsius_readings(live_rows(readings)).filter(
        col("temperature").isNotNull()
    )
    hourly = aggregate_by_slot(
        valid_readings.withColumn("second", clock.epoch_seconds()),
        clock.HOUR,
        "hour",
        F.min("second").alias("after_at"),
        min_by("temperature", "second").alias("after"),
        F.max("second").alias("closing_at"),
        max_by("temperature", "second").alias("closing"),
    )
    street_window = Window.partitionBy("street").orderBy("hour")
    boundaries = hourly.withColumns(
        {
            "before_at": lag("closing_at").over(street_window),
            "before": lag("closing").over(street_window),
            "first_hour": coalesce(lag("hour").over(street_window) + 1, "hour"),
        }
    ).withColumn("full_hour", explode(sequence("first_hour", "hour")))

    boundary_at = col("full_hour") * clock.HOUR
    before_at = col("before_at")
    after_at = col("after_at")
    before, after = col("before"), col("after")
    is_observed = after_at == boundary_at
    can_interpolate = after_at - before_at <= max_gap
    interpolated = before + (after - before) * (boundary_at - before_at) / (
        after_at - before_at
    )
    return boundaries.filter(is_observed | before_at.isNotNull()).select(
        "street",
        clock.from_epoch_seconds(boundary_at).alias("hour_start"),
        when(is_observed, after)
        .when(can_interpolate, interpolated)
        .alias("temperature"),
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def build_daily_temperature_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size quantile sketch of temperatures per street and day."""
    return (
        _to_celsius_readings(readings)
        .filter(col("temperature").isNotNull())
        .groupBy("street", clock.date_of().alias("reading_date"))
        .agg(
            count("*").alias("observations"),
            kll_sketch_agg_double("temperature", _SKETCH_SIZE).alias("sketch"),
        )
    )


def compute_weekly_temperature_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 per street and week from the output of :func:`build_daily_temperature_sketches`."""
    merged = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    return sketches.groupBy(
        "street", clock.week_start("reading_date").alias("week_start")
    ).agg(
        F.sum("observations").alias("observations"),
        count("*").cast("int").alias("days"),
        *[
            kll_sketch_get_quantile_double(merged, lit(rank)).alias(name)
            for name, rank in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items()
        ],
    )
