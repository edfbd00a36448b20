"""Model queries. Each prediction includes the actual value and a naive baseline for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, hour

from crosswind.models import city_index, density, profiles, risk, sensitivity
from crosswind.plans import inputs

# Default train/test split: models are trained on the days before this date and tested on the rest.
FIRST_UNSEEN_DAY = date(2025, 1, 2)


def city_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly citywide traffic index."""
    return city_index.city_traffic_index(inputs.traffic(spark, data_dir))


def street_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streets into four groups by the shape of their daily traffic profile."""
    return profiles.cluster_streets(inputs.traffic(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, train_before: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Forecast each street's density one hour ahead."""
    return density.forecast(inputs.traffic(spark, data_dir), train_before)


def congestion_risk(
    spark: SparkSession, data_dir: str, train_before: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Predict the probability of high density per street and hour, one day ahead."""
    return risk.congestion_risk(inputs.traffic(spark, data_dir), train_before)


def rain_nowcast(
    spark: SparkSession, data_dir: str, train_before: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Predict each street's probability of rain in the next hour."""
    return risk.rain_nowcast(inputs.weather(spark, data_dir), train_before)


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each camera's missing hours, plus a 10% holdout of its observed hours for validation."""
    is_holdout = (dayofmonth("hour_start") + hour("hour_start")) % 10 == 0
    return density.impute(inputs.traffic(spark, data_dir), is_holdout)


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of rain and temperature on each street's rider count."""
    return sensitivity.weather_sensitivity(
        inputs.traffic(spark, data_dir), inputs.weather(spark, data_dir)
    )
