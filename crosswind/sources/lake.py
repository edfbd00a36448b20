"""Data lake of enriched readings, stored as Parquet and partitioned by year/month/day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosswind.feeds import get_feed
from crosswind.functions.columns import any_of
from crosswind.operators.enrich import with_calendar
from crosswind.operators.readings import HourSet, drop_null_keys
from crosswind.sources.partitioned import PartitionedFolder

# How a row was ingested. A row is identified by its origin and its position in that source.
ARCHIVED = "archived"
BACKFILLED = "backfilled"
IMPORTED = "imported"
PROVENANCE_COLUMNS = {"seq": "bigint", "origin": "string", "renamed_from": "string"}


def open_lake(spark: SparkSession, path: str, feed: str) -> PartitionedFolder:
    """Return the partitioned lake folder for a feed."""
    columns = {**get_feed(feed).archived, **PROVENANCE_COLUMNS}
    return PartitionedFolder(
        spark,
        path,
        columns,
        partition_by=("year", "month", "day"),
        sort_by=("time_of_day",),
    )


def to_lake_rows(readings: DataFrame, feed: str, origin: str) -> DataFrame:
    """Drop readings with null keys and add the lake's derived, calendar and provenance columns."""
    provenance = {"origin": lit(origin), "renamed_from": lit(None).cast("string")}
    return with_calendar(get_feed(feed).enrich(drop_null_keys(readings))).withColumns(
        provenance
    )


def lake_day_partitions(days: Iterable[date]) -> list[str]:
    """Return the lake partition paths for the given days."""
    return [f"year={day.year}/month={day.month}/day={day.day}" for day in days]


def read_days(lake: PartitionedFolder, days: Iterable[date] | None) -> DataFrame:
    """Read the given days, or all partitions if ``days`` is None."""
    return lake.read(None if days is None else lake_day_partitions(days))


def read_hours(lake: PartitionedFolder, hours: HourSet) -> DataFrame:
    """Read the given hours. Parquet predicate pushdown works on ``time_of_day`` but not on ``timestamp_ntz``."""
    hour_filters = [
        col("time_of_day").between(f"{hour:02}:00:00", f"{hour:02}:59:59")
        for hour in hours.of_day
    ]
    return read_days(lake, hours.days).filter(
        any_of([lit(False), *hour_filters]) & hours.hold()
    )
