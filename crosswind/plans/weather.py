"""Weather reports and combined weather and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.analytics import climate, cross_feed, spatial
from crosswind.plans import inputs
from crosswind.sources.keyed import new_generation
from crosswind.sources.warehouse import Warehouse


def weather_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize typical weather by street and hour of day."""
    return climate.aggregate_by_hour_of_day(inputs.weather(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by street and direction."""
    return climate.wind_rose(inputs.weather(spark, data_dir))


def humidex_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored humidex with one computed from a realistic dew point."""
    return climate.compare_humidex_methods(inputs.weather(spark, data_dir))


def hourly_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each street's temperature to an hourly series, interpolating short gaps."""
    return climate.interpolate_hourly_temperatures(inputs.weather(spark, data_dir))


def weekly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a temperature sketch per street and day, and compute weekly percentiles from the stored sketches."""
    sketch_table = Warehouse.temporary(spark).table(climate.TEMPERATURE_SKETCHES)
    sketch_table.upsert(
        climate.build_daily_temperature_sketches(inputs.weather(spark, data_dir)),
        new_generation(),
    )
    return climate.compute_weekly_temperature_quantiles(sketch_table.read())


def weather_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag faulty values by comparing each site's hourly temperature with nearby sites."""
    return spatial.flag_temperature_outliers(
        inputs.weather(spark, data_dir), inputs.sites(spark, data_dir)
    )


def weather_fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures for sites without weather data by propagating values from neighbouring sites."""
    return spatial.impute_from_neighbours(
        inputs.weather(spark, data_dir), inputs.sites(spark, data_dir)
    )


def traffic_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live traffic reading to the last reported weather for its street."""
    return cross_feed.join_traffic_with_weather(
        inputs.traffic(spark, data_dir), inputs.weather(spark, data_dir)
    )


def rain_effect_on_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts for each vehicle type between wet and dry hours."""
    return cross_feed.compute_rain_effect(
        inputs.traffic(spark, data_dir), inputs.weather(spark, data_dir)
    )


def traffic_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each street's hourly density with its temperature, humidity, pressure and wind speed."""
    return cross_feed.compute_weather_correlation(
        inputs.traffic(spark, data_dir), inputs.weather(spark, data_dir)
    )


def heat_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hot hours and rider heat exposure per street and day."""
    return cross_feed.compute_heat_exposure(
        inputs.traffic(spark, data_dir), inputs.weather(spark, data_dir)
    )
