"""Derived columns, shared by the streaming and batch layers to keep them consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour

from crosswind.functions import clock, weather
from crosswind.functions.traffic import density_score, traffic_density
from crosswind.schemas import TEMPERATURES


def enrich_traffic(readings: DataFrame) -> DataFrame:
    """Add the traffic density category."""
    return readings.withColumn("traffic_density", traffic_density(density_score()))


def enrich_weather(readings: DataFrame) -> DataFrame:
    """Convert the four temperatures from Kelvin to Celsius, then add weather categories and comfort indices."""
    in_celsius = readings.withColumns(
        {name: weather.kelvin_to_celsius(name) for name in TEMPERATURES}
    )
    return in_celsius.withColumns(
        {
            "humidity_level": weather.humidity_level("humidity"),
            "thermal_comfort": weather.thermal_comfort("temperature"),
            "wind_direction": weather.wind_direction("wind_deg"),
            "humidex": weather.humidex(
                "temperature", weather.nominal_dew_point("humidity")
            ),
            "heat_index": weather.heat_index("temperature", "humidity"),
        }
    )


def with_execution_hour(readings: DataFrame) -> DataFrame:
    """Add the hour of day, which is part of the live tables' key."""
    return readings.withColumn("execution_hour", hour("execution_time"))


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add the calendar columns stored in the data lake: part of day, weekday, date parts and time of day."""
    return readings.withColumns(
        {
            "part_of_day": clock.part_of_day(),
            **clock.calendar_columns("execution_time"),
            "time_of_day": clock.time_of_day("execution_time"),
        }
    )
