"""Windowed aggregations per street that accept arbitrarily late data while keeping state bounded.

An event-time watermark would bound the state but drop late messages. Instead, state is also keyed by the *processing
day* (the ``shift`` column) and the watermark is set on that, so no message is ever considered late. A message for an
old window starts another partial aggregate row, and a window's partial aggregates are merged on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    current_timestamp,
    floor,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions import clock
from crosswind.schemas import TableLayout
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.runner import start_upsert_stream

# State is retained for windows that received a message in the current or previous processing-time bucket.
SHIFT_SECONDS = clock.DAY

_AGGREGATE_TYPES = {
    "count": "bigint",
    "sum": "double",
    "min": "double",
    "max": "double",
}


@dataclass(frozen=True)
class WindowedAggregation:
    """A streaming aggregation that stores ``rows`` and each measure's ``_count``, ``_sum``, ``_min`` and ``_max``."""

    name: str
    measures: tuple[str, ...]
    length: int
    slide: int | None = None

    @property
    def layout(self) -> TableLayout:
        key_columns = {
            "window_start": "timestamp_ntz",
            "street": "string",
            "shift": "timestamp",
        }
        agg_columns = {
            f"{measure}_{agg_name}": dtype
            for measure in self.measures
            for agg_name, dtype in _AGGREGATE_TYPES.items()
        }
        return TableLayout(
            self.name,
            {**key_columns, "rows": "bigint", **agg_columns},
            tuple(key_columns),
            key_date="window_start",
        )

    def start(
        self, readings: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> StreamingQuery:
        """Aggregate a stream of readings, upserting the windows that each micro-batch changes."""
        processing_bucket = timestamp_seconds(
            floor(unix_seconds(current_timestamp()) / SHIFT_SECONDS) * SHIFT_SECONDS
        )
        window = F.window(
            "execution_time",
            f"{self.length} seconds",
            f"{self.slide or self.length} seconds",
        )
        aggregates = [
            call_function(agg_name, col(measure)).alias(f"{measure}_{agg_name}")
            for measure in self.measures
            for agg_name in _AGGREGATE_TYPES
        ]
        changes = (
            readings.withColumn("shift", processing_bucket)
            .withWatermark("shift", f"{2 * SHIFT_SECONDS} seconds")
            .groupBy("street", window, "shift")
            .agg(count("*").alias("rows"), *aggregates)
            .withColumn("window_start", col("window.start"))
        )
        return start_upsert_stream(
            changes, warehouse.table(self.layout), warehouse, every
        )

    def read(self, warehouse: Warehouse, *aggregates: Column) -> DataFrame:
        """Return one row per street and ``window_start`` by applying ``aggregates`` to the window's partial rows."""
        return (
            warehouse.table(self.layout)
            .read()
            .groupBy("street", "window_start")
            .agg(*aggregates)
        )
