"""Estimate the effect of rain and temperature on each street's rider count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, hour, when

from crosswind.functions import clock
from crosswind.functions.traffic import riders
from crosswind.functions.weather import is_wet
from crosswind.operators.rollups import aggregate_by_hour, aggregate_by_slot

# Rain and temperature count as collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def weather_sensitivity(
    traffic: DataFrame, weather: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Return per-street OLS slopes of hourly riders on wet fraction and temperature, controlling for hour of day.

    Hour-of-day fixed effects are equivalent to centring within each hour (Frisch and Waugh, 1933). That leaves two
    normal equations built from five sums, so two aggregations fit all streets at once.
    """
    hourly_weather = aggregate_by_slot(
        weather,
        clock.HOUR,
        "hour",
        avg("temperature").alias("heat"),
        avg(is_wet().cast("double")).alias("wet"),
    )
    hourly = (
        aggregate_by_hour(traffic, avg(riders()).alias("riders"))
        .join(hourly_weather, ["street", "hour"])
        .dropna()
    )

    def sum_centred_products(x: str, y: str) -> Column:
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return (
            when(both_vary, covar_pop(x, y) * count("*"))
            .otherwise(0.0)
            .alias(f"{x}_{y}")
        )

    pairs = [
        ("wet", "wet"),
        ("wet", "heat"),
        ("heat", "heat"),
        ("wet", "riders"),
        ("heat", "riders"),
    ]
    sums_by_hour = hourly.groupBy("street", hour("hour_start")).agg(
        count("*").alias("hours"), *[sum_centred_products(x, y) for x, y in pairs]
    )
    wet_wet, wet_heat, heat_heat, wet_riders, heat_riders = (
        F.sum(f"{x}_{y}") for x, y in pairs
    )
    determinant = wet_wet * heat_heat - wet_heat * wet_heat
    divisor = when(
        (F.sum("hours") >= min_hours)
        & (determinant > _COLLINEARITY_TOLERANCE * wet_wet * heat_heat),
        determinant,
    )
    return sums_by_hour.groupBy("street").agg(
        F.sum("hours").alias("hours"),
        ((heat_heat * wet_riders - wet_heat * heat_riders) / divisor).alias(
            "wet_effect"
        ),
        ((wet_wet * heat_riders - wet_heat * wet_riders) / divisor).alias(
            "temperature_effect"
        ),
    )
