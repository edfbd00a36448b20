"""Tables with one row per key and last-write-wins upserts."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from crosswind.functions.clock import HOUR, slot_number
from crosswind.operators.readings import latest_by_key
from crosswind.schemas import READING_KEY, TableLayout, conform_to_schema
from crosswind.sources.partitioned import PartitionedFolder

VERSION_COLUMNS = ("generation", "seq")

# Live table generations. All topic writes share one, so ``seq`` resolves conflicts between merges and streams.
FROM_HISTORY, FROM_ARCHIVE, FROM_TOPIC = -2, -1, 0


def new_generation() -> int:
    """Return the current time in microseconds, as a generation greater than those of all previous runs."""
    return time.time_ns() // 1000


def day_partitions(days: Iterable[date]) -> list[str]:
    """Return the ``key_date`` partition names for the given days."""
    return [f"key_date={day}" for day in days]


def partition_day(partition: str) -> date:
    return date.fromisoformat(partition.removeprefix("key_date="))


class KeyedTable(Protocol):
    layout: TableLayout

    def create(self) -> None:
        """Ensure the table exists, preserving any existing rows."""

    def upsert(self, df: DataFrame, generation: int = 0) -> None:
        """Upsert rows. The highest ``generation`` takes precedence, then the highest ``seq`` if present."""

    def read(self, since: date | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to keys dated on or after ``since``."""

    def compact(self) -> None:
        """Reclaim the space used by superseded rows."""


class ParquetTable:
    """A merge-on-read keyed table backed by plain Parquet.

    Upserts are append-only, so their cost is independent of table size, and reads select the latest version of each
    key. Upserts are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.layout = layout
        columns = {
            **layout.columns,
            **dict.fromkeys(VERSION_COLUMNS, "bigint"),
            "key_date": "date",
        }
        sort_by = tuple(
            column for column in ("execution_hour", "street") if column in layout.key
        )
        self.folder = PartitionedFolder(spark, path, columns, ("key_date",), sort_by)

    def create(self) -> None:
        self.folder.create()

    def upsert(self, df: DataFrame, generation: int = 0) -> None:
        metadata_columns = {
            "generation": lit(generation),
            "key_date": expr(self.layout.key_date),
        }
        if "seq" not in df.columns:
            metadata_columns["seq"] = lit(0)
        self.folder.append(
            df.withColumns(metadata_columns), gather=not self.layout.bulky
        )

    def read(self, since: date | None = None) -> DataFrame:
        return self.resolve(
            self.versions(self.days_from(since) if since else None)
        ).select(*self.layout.columns)

    def read_outcomes(self, generation: int) -> DataFrame:
        """Return current rows with the ``outcome`` (kept, inserted or replaced) of writes from ``generation`` on."""
        value_columns = [
            column for column in self.layout.columns if column not in self.layout.key
        ]
        outcome = (
            when(F.max("generation") < generation, "kept")
            .when(F.min("generation") >= generation, "inserted")
            .otherwise("replaced")
        )
        latest_values = max_by(struct(*value_columns), struct(*VERSION_COLUMNS))
        versions, group_columns = self._dealt(self.versions())
        outcomes_df = versions.groupBy(*group_columns).agg(
            latest_values.alias("newest"), outcome.alias("outcome")
        )
        return outcomes_df.select(*self.layout.key, "newest.*", "outcome")

    def insert_new(self, df: DataFrame) -> None:
        """Insert only rows with new keys. Intended for immutable rows that may be delivered more than once."""
        if self.folder.partitions():
            days = [
                day
                for (day,) in df.select(expr(self.layout.key_date).cast("date"))
                .distinct()
                .collect()
            ]
            df = df.join(self.versions(days), list(self.layout.key), "left_anti")
        self.upsert(df)

    def days_from(self, start_date: date) -> list[date]:
        """List the partition dates on or after ``start_date``. Requires a date-partitioned table."""
        return [
            day
            for day in map(partition_day, self.folder.partitions())
            if day >= start_date
        ]

    def versions(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return all stored row versions, optionally filtered to ``days`` and to generations less than ``before``."""
        versions = self.folder.read(None if days is None else day_partitions(days))
        return (
            versions if before is None else versions.filter(col("generation") < before)
        )

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version."""
        return latest_by_key(*self._dealt(versions), VERSION_COLUMNS).select(
            *versions.columns
        )

    def lookup(self, keys_df: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the latest row in ``versions`` for each key in ``keys_df``."""
        join_key = list(self.layout.key)
        return latest_by_key(
            versions.join(keys_df.select(*join_key), join_key, "left_semi"),
            join_key,
            VERSION_COLUMNS,
        )

    def compact(self, before: int | None = None) -> None:
        """Compact date partitions that have received many upserts, keeping only the latest version of each key.

        No other job may write to the table concurrently. A stream about to write generation n passes ``before=n``, so
        that output from a failed attempt cannot replace the versions that the retry depends on.
        """
        generation_filter = lit(True) if before is None else col("generation") < before
        self.folder.compact(
            lambda df: self.resolve(df.filter(generation_filter)),
            churning=not self.layout.bulky,
        )

    def _dealt(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Repartition row versions for grouping by key if needed, and return them with the grouping columns.

        Readings are rarely replaced, so sorting to deduplicate before the shuffle removes very little data and spills
        the whole table. Instead, they are repartitioned directly by street and hour. This reduces skew from high-volume
        streets and lets a downstream per-street aggregation partially aggregate within each partition.
        """
        key_columns = list(self.layout.key)
        if not (self.layout.bulky and set(READING_KEY) <= set(key_columns)):
            return df, key_columns
        return df.withColumn("_hour", slot_number(HOUR)).repartition(
            "street", "_hour"
        ), [*key_columns, "_hour"]


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a database that upserts by primary key, such as Cassandra, accessed through its Spark connector.

    By default the database orders writes by arrival, so ``seq`` only resolves conflicts within a single upsert. If the
    connector has a ``write_time_option`` naming a write timestamp column, conflicts resolve as in a Parquet table.
    These timestamps are logical rather than wall-clock, so every write to the table must use them from the start.
    """

    spark: SparkSession
    layout: TableLayout
    source_format: str
    options: Mapping[str, str]
    write_time_option: str | None = None

    def create(self) -> None:
        """Fail fast if the table or a column is missing. Tables are created by the database administrator."""
        self.read()

    def upsert(self, df: DataFrame, generation: int = 0) -> None:
        if "seq" in df.columns:
            df = latest_by_key(df, self.layout.key, ["seq"])
        columns = dict(self.layout.columns)
        options = dict(self.options)
        if self.write_time_option:
            df = df.withColumn("write_time", _write_timestamp(df, generation))
            columns["write_time"], options[self.write_time_option] = (
                "bigint",
                "write_time",
            )
        conform_to_schema(df, columns).write.save(
            format=self.source_format, mode="append", **options
        )

    def read(self, since: date | None = None) -> DataFrame:
        df = conform_to_schema(
            self.spark.read.format(self.source_format).options(**self.options).load(),
            self.layout.columns,
        )
        return (
            df.filter(expr(self.layout.key_date).cast("date") >= str(since))
            if since
            else df
        )

    def compact(self) -> None:
        """No-op: the database handles compaction."""


def _write_timestamp(df: DataFrame, generation: int) -> Column:
    """Encode a version as a logical timestamp: ``seq`` for messages and the generation for rollups.

    Historical loads sort below both. Each historical source has a reserved interval at the bottom of the 64-bit range,
    within which later loads take precedence.
    """
    if generation < FROM_TOPIC:
        return lit(-(1 << 63) + ((generation - FROM_HISTORY) << 53) + new_generation())
    return (
        col("seq")
        if generation == FROM_TOPIC and "seq" in df.columns
        else lit(generation)
    )


def require_parquet_table(table: KeyedTable) -> ParquetTable:
    """Return the table if it is Parquet-backed, otherwise raise. Jobs that rewrite files cannot use a connector."""
    if not isinstance(table, ParquetTable):
        raise ValueError(
            f"{table.layout.name} is kept in a database; this job needs a Parquet table"
        )
    return table
