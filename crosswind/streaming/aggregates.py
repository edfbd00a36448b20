"""Streaming aggregations per street.

These use Spark's built-in stateful aggregations in update mode: tasks partially aggregate before the shuffle, and
each micro-batch writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions import clock
from crosswind.functions.statistics import pooled_mean
from crosswind.functions.traffic import density_score
from crosswind.functions.weather import kelvin_to_celsius, thermal_comfort
from crosswind.operators.messages import accepted_readings
from crosswind.schemas import TRAFFIC_READING, TableLayout
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.runner import start_upsert_stream
from crosswind.streaming.windows import WindowedAggregation

ALLOWED_LATENESS = clock.HOUR

TRAFFIC_WINDOWS = WindowedAggregation(
    "traffic_windows", ("score",), length=10 * clock.MINUTE, slide=5 * clock.MINUTE
)
WEATHER_PERIODS = WindowedAggregation(
    "weather_periods", ("temperature", "humidity", "wind_speed"), length=clock.PERIOD
)
STREET_HOURS = WindowedAggregation(
    "street_hours",
    ("from_camera", "score", "temperature", "humidity"),
    length=clock.HOUR,
)

LATE_TRAFFIC = TableLayout(
    "late_traffic",
    {"seq": "bigint", "received_at": "timestamp_ntz", **TRAFFIC_READING},
    key=("seq", "received_at"),
    key_date="received_at",
)
CURRENT_WEATHER = TableLayout(
    "current_weather",
    {
        "street": "string",
        "execution_time": "timestamp_ntz",
        "weather_main": "string",
        "weather_description": "string",
        "temperature": "double",
        "humidity": "float",
        "wind_speed": "float",
        "thermal_comfort": "string",
    },
    key=("street",),
)


def start_traffic_windows(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate on-time traffic messages into ten-minute windows that slide every five minutes."""
    return TRAFFIC_WINDOWS.start(
        _read_traffic_stream(topic).filter(~_is_late()), warehouse, every
    )


def read_traffic_windows(warehouse: Warehouse) -> DataFrame:
    """Return the message count and the mean and maximum score per street and window."""
    return TRAFFIC_WINDOWS.read(
        warehouse,
        F.sum("rows").alias("messages"),
        pooled_mean("score").alias("mean_score"),
        F.max("score_max").alias("max_score"),
    )


def start_late_traffic(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write late-arriving messages, which the traffic windows exclude, to :data:`LATE_TRAFFIC`."""
    return start_upsert_stream(
        _read_traffic_stream(topic).filter(_is_late()),
        warehouse.table(LATE_TRAFFIC),
        warehouse,
        every,
    )


def start_current_weather(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each street's latest reading into :data:`CURRENT_WEATHER`. Late data never overwrites a newer reading."""
    value_columns = [
        column
        for column in CURRENT_WEATHER.columns
        if column not in ("street", "execution_time")
    ]
    readings = _read_weather_stream(topic).withColumn(
        "thermal_comfort", thermal_comfort("temperature")
    )
    latest_readings = readings.groupBy("street").agg(
        F.max(struct("execution_time", "seq", *value_columns)).alias("newest")
    )
    return start_upsert_stream(
        latest_readings.select("street", "newest.*"),
        warehouse.table(CURRENT_WEATHER),
        warehouse,
        every,
    )


def start_weather_rollup(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate weather readings by part of day, ahead of the nightly rollup."""
    return WEATHER_PERIODS.start(_read_weather_stream(topic), warehouse, every)


def read_weather_rollup(warehouse: Warehouse) -> DataFrame:
    """Return temperature statistics, mean humidity and mean wind speed per street, date and part of day."""
    aggregates = {
        "observations": F.sum("rows"),
        "avg_temperature": pooled_mean("temperature"),
        "max_temperature": F.max("temperature_max"),
        "min_temperature": F.min("temperature_min"),
        "avg_humidity": pooled_mean("humidity"),
        "avg_wind_speed": pooled_mean("wind_speed"),
    }
    return WEATHER_PERIODS.read(
        warehouse, *[expr.alias(name) for name, expr in aggregates.items()]
    ).select(
        "street",
        clock.date_of("window_start").alias("rollup_date"),
        clock.part_of_day("window_start").alias("part_of_day"),
        *aggregates,
    )


def start_street_hours(
    traffic: Topic, weather: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate the traffic and weather feeds together per street and hour.

    The feeds are unioned because a stream-stream join would have to buffer messages until the slower feed caught up.
    """
    traffic_readings = _read_traffic_stream(traffic).withColumn("from_camera", lit(1))
    return STREET_HOURS.start(
        traffic_readings.unionByName(
            _read_weather_stream(weather), allowMissingColumns=True
        ),
        warehouse,
        every,
    )


def read_street_hours(warehouse: Warehouse) -> DataFrame:
    """Return each feed's message count and the mean score, temperature and humidity per street and hour."""
    traffic_rows = F.sum("from_camera_count")
    return STREET_HOURS.read(
        warehouse,
        traffic_rows.alias("traffic_rows"),
        (F.sum("rows") - traffic_rows).alias("weather_rows"),
        pooled_mean("score").alias("mean_score"),
        pooled_mean("temperature").alias("avg_temperature"),
        pooled_mean("humidity").alias("avg_humidity"),
    ).withColumnRenamed("window_start", "hour_start")


def _read_traffic_stream(topic: Topic) -> DataFrame:
    return accepted_readings(topic.stream(), "traffic").withColumn(
        "score", density_score()
    )


def _read_weather_stream(topic: Topic) -> DataFrame:
    return accepted_readings(topic.stream(), "weather").withColumn(
        "temperature", kelvin_to_celsius("temperature")
    )


def _is_late() -> Column:
    """Flag late messages by their own timestamps. A watermark would make lateness depend on read order."""
    return col("received_at") > clock.add_seconds("execution_time", ALLOWED_LATENESS)
