"""Schemas and keys for all inputs, messages and stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the given columns in order and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        ]
    )


@dataclass(frozen=True)
class TableLayout:
    """Definition of a table with one row per key.

    ``key_date`` is a SQL expression for a row's partition date, which enables partition pruning on reads. A newer
    version of a row must not have an earlier date. ``bulky`` marks a high-volume table with roughly one row per
    reading, which is written without a shuffle.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    key_date: str = "NULL"
    bulky: bool = False


VEHICLES = ("bicycle", "car", "motorcycle", "bus", "truck")
OBJECTS = (*VEHICLES, "traffic_light", "stop_sign")
TEMPERATURES = ("temperature", "feels_like_temperature", "temp_min", "temp_max")

# Time comes first because Spark sorts on a prefix of the first column, and a high-volume street would cause many ties.
READING_KEY = ("execution_time", "street")

BOXES = "array<struct<class_id: int, confidence: double>>"

SITE = {
    "street": "string",
    "display_name": "string",
    "lat": "double",
    "lon": "double",
    "camera_url": "string",
}
CAPTURED_FILE = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}
FRAME_DETECTION = {
    "frame_id": "bigint",
    "street": "string",
    "captured_at": "timestamp_ntz",
    "boxes": BOXES,
}
WEATHER_RESPONSE = {
    "call_id": "bigint",
    "street": "string",
    "lat": "double",
    "lon": "double",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "response_body": "string",
}
MESSAGE = {"seq": "bigint", "received_at": "timestamp_ntz", "payload": "string"}

TRAFFIC_READING = {
    "street": "string",
    **dict.fromkeys(OBJECTS, "int"),
    "execution_time": "timestamp_ntz",
}
WEATHER_READING = {
    **dict.fromkeys(("street", "weather_main", "weather_description"), "string"),
    **dict.fromkeys(
        (*TEMPERATURES, "pressure", "humidity", "wind_speed", "wind_deg"), "float"
    ),
    "execution_time": "timestamp_ntz",
}

_WEATHER_CLASSES = dict.fromkeys(
    ("humidity_level", "thermal_comfort", "wind_direction"), "string"
)
_PERIOD_COLUMNS = {
    "part_of_day": "string",
    "day_of_week": "string",
    "day": "int",
    "month": "int",
    "year": "int",
}

# The lake stores derived measures in double precision; the serving tables downcast them to 32-bit floats.
ARCHIVED_TRAFFIC = {
    **TRAFFIC_READING,
    "traffic_density": "string",
    **_PERIOD_COLUMNS,
    "time_of_day": "string",
}
ARCHIVED_WEATHER = {
    **WEATHER_READING,
    **_WEATHER_CLASSES,
    **dict.fromkeys((*TEMPERATURES, "humidex", "heat_index"), "double"),
    **_PERIOD_COLUMNS,
    "time_of_day": "string",
}

# Rollup measures: output column -> (aggregate function, source column in the lake).
TRAFFIC_MEASURES = {
    column: (agg_func, vehicle)
    for vehicle in VEHICLES
    for column, agg_func in (
        (f"{vehicle}_per_observation", "avg"),
        (f"max_{vehicle}_count", "max"),
    )
}
_SUMMARY_AGGREGATES = ("avg", "max", "min")
WEATHER_MEASURES = {
    f"{agg_func}_{source_column}": (agg_func, source_column)
    for source_column, agg_funcs in {
        "temperature": _SUMMARY_AGGREGATES,
        "feels_like_temperature": ("avg",),
        "humidity": _SUMMARY_AGGREGATES,
        "pressure": _SUMMARY_AGGREGATES,
        "wind_speed": _SUMMARY_AGGREGATES,
        "humidex": _SUMMARY_AGGREGATES,
        "heat_index": _SUMMARY_AGGREGATES,
    }.items()
    for agg_func in agg_funcs
}
VEHICLE_MEANS = tuple(f"{vehicle}_per_observation" for vehicle in VEHICLES)


def _live_table_layout(name: str, columns: Columns) -> TableLayout:
    key_columns = (*READING_KEY, "execution_hour")
    return TableLayout(
        name,
        {**columns, "execution_hour": "int"},
        key_columns,
        "execution_time",
        bulky=True,
    )


def _rollup_table_layout(name: str, measures: Columns) -> TableLayout:
    key_columns = ("year", "month", "day", "street", "part_of_day")
    return TableLayout(
        name,
        {"street": "string", **measures, **_PERIOD_COLUMNS},
        key_columns,
        "make_date(year, month, day)",
    )


LIVE_TRAFFIC = _live_table_layout(
    "live_traffic", {**TRAFFIC_READING, "traffic_density": "string"}
)
LIVE_WEATHER = _live_table_layout(
    "live_weather",
    {**WEATHER_READING, **_WEATHER_CLASSES, "humidex": "float", "heat_index": "float"},
)
TRAFFIC_ROLLUP = _rollup_table_layout(
    "traffic_rollup",
    {
        column: "float" if column in VEHICLE_MEANS else "int"
        for column in TRAFFIC_MEASURES
    },
)
WEATHER_ROLLUP = _rollup_table_layout(
    "weather_rollup", dict.fromkeys(WEATHER_MEASURES, "float")
)


def rejects_table_layout(job_name: str) -> TableLayout:
    """Return the layout of a job's dead-letter table: one row per rejected message, with the rejection reason."""
    return TableLayout(
        f"{job_name}_rejects",
        {**MESSAGE, "reject_reason": "string"},
        ("seq", "received_at"),
        "received_at",
    )
