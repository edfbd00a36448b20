"""A partitioned Parquet folder with a fixed schema and one writer at a time."""

from __future__ import annotations

import secrets
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    count,
    regexp_extract,
    size,
    substring_index,
    xxhash64,
)

from crosswind.schemas import Columns, conform_to_schema, to_ddl
from crosswind.sources import files
from crosswind.sources.scratch import TempFolder

# Compact a partition when it exceeds this file count and its average file size is below this threshold.
MAX_SMALL_FILES = 32
SMALL_FILE_BYTES = 8 * 2**20

# In update-heavy folders, also compact a partition when it exceeds this many writes.
MAX_WRITES = 32

# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_running_writes: Counter[SparkSession] = Counter()
_running_writes_lock = threading.Lock()


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that tasks skip sorting rows by partition before writing.

    Spark only exposes this as a session-level setting, so it is reference-counted across overlapping writes and unset
    after the last one. A value already configured on the session is left unchanged.
    """
    with _running_writes_lock:
        owns_setting = (
            spark in _running_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _running_writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


@dataclass(frozen=True)
class PartitionedFolder:
    """Partitions are named by their relative path, such as ``year=2025/month=1/day=6``.

    By default each task writes its own rows, without a shuffle, which suits readings that come roughly in time order.
    Rows that are few, or scattered over all tasks, would make many tiny files; write those with ``gather=True``.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    """Sort order within files written with ``gather=True``, which enables data skipping on these columns."""

    def create(self) -> None:
        """Create the folder if it does not exist."""
        files.make_folder(self.spark, self.path)

    def partitions(self) -> list[str]:
        return list(self._roots())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions, or only the given ones without listing the others."""
        paths_by_root: dict[str, list[str]] = {}
        for partition, root in sorted(
            self._roots(None if partitions is None else set(partitions)).items()
        ):
            paths_by_root.setdefault(root, []).append(f"{root}/{partition}")
        if not paths_by_root:
            return self.spark.range(0).selectExpr(
                *[
                    f"NULL::{data_type} AS {name}"
                    for name, data_type in self.columns.items()
                ]
            )
        return reduce(
            DataFrame.unionByName,
            [self._scan(root, paths) for root, paths in paths_by_root.items()],
        )

    def append(self, rows: DataFrame, gather: bool = False) -> None:
        """Append rows to their partitions."""
        self.recover()
        # Without a unique attempt ID, this commit would also publish files left behind by a killed writer.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._write(rows, self.path, "append", gather, **attempt_options)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.recover()
        self._overwrite_partitions(rows)

    def rewrite(
        self,
        partitions: list[str],
        transform: Callable[[DataFrame], DataFrame],
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions with the output of ``transform``, rebalancing file sizes by default.

        The output is fully staged first, so an interruption at any point leaves either the old partitions or a complete
        copy of the new ones. A partition for which ``transform`` returns no rows is left unchanged.
        """
        self.recover()
        if partitions:
            staging_folder = TempFolder(self.spark, f"{self.path}/_staging", "rewrite")
            self._write(
                transform(self.read(partitions)), staging_folder.path, "append", gather
            )
            files.touch(self.spark, f"{staging_folder.path}/_STAGED")
            self._apply(staging_folder.path)
            staging_folder.discard()

    def compact(
        self,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
        churning: bool = False,
    ) -> None:
        """Compact partitions with many small files, applying ``deduplicate`` to their rows if given.

        Set ``churning`` for update-heavy folders to also compact partitions with many writes, regardless of file size.
        """
        self.recover()
        self.rewrite(self._crowded(churning), deduplicate or (lambda rows: rows))

    def recover(self) -> None:
        """Complete any interrupted rewrites. Their staged copies are marked as applied and left in place."""
        for staged_path in self._unfinished_rewrites():
            self._apply(staged_path)

    def inventory(self) -> dict[str, Row]:
        """Return per-partition stats: ``files``, ``bytes``, ``writes`` and a ``fingerprint`` of the file paths."""
        paths = [f"{root}/{partition}" for partition, root in self._roots().items()]
        if not paths:
            return {}
        # Only file names and sizes are read. Spark includes the write's ID in each of its output file names.
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        depth = len(self.partition_by)
        partition = substring_index(
            substring_index("path", "/", -depth - 1), "/", depth
        ).alias("partition")
        stats_df = files_df.groupBy(partition).agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            size(
                collect_set(regexp_extract("path", r"part-\d+-([0-9a-f-]{36})", 1))
            ).alias("writes"),
            bit_xor(xxhash64("path")).alias("fingerprint"),
        )
        return {row.partition: row for row in stats_df.collect()}

    def _crowded(self, churning: bool) -> list[str]:
        def needs_compaction(stats: Row) -> bool:
            has_many_small_files = (
                stats.files > MAX_SMALL_FILES
                and stats.bytes < stats.files * SMALL_FILE_BYTES
            )
            return has_many_small_files or (churning and stats.writes > MAX_WRITES)

        if files.count_files(self.spark, self.path) <= min(MAX_SMALL_FILES, MAX_WRITES):
            return []
        return [
            partition
            for partition, stats in self.inventory().items()
            if needs_compaction(stats)
        ]

    def _roots(self, partitions: set[str] | None = None) -> dict[str, str]:
        """Map each partition to the root to read it from: this folder or the staged copy of an unfinished rewrite."""
        roots = (self.path, *self._unfinished_rewrites())
        return {
            partition: root
            for root in roots
            for partition in self._partitions_in(root, partitions)
        }

    def _partitions_in(self, root: str, partitions: set[str] | None) -> list[str]:
        if partitions is not None:
            return [
                partition
                for partition in partitions
                if files.exists(self.spark, f"{root}/{partition}")
            ]
        paths = [""]
        for column in self.partition_by:
            entries = [
                (parent, name)
                for parent in paths
                for name in files.list_folder(self.spark, f"{root}/{parent}")
            ]
            paths = [
                f"{parent}{name}/"
                for parent, name in entries
                if name.startswith(f"{column}=")
            ]
        return [partition.rstrip("/") for partition in paths]

    def _unfinished_rewrites(self) -> list[str]:
        staging_root = f"{self.path}/_staging"
        rewrite_paths = [
            f"{staging_root}/{name}"
            for name in files.list_folder(self.spark, staging_root)
        ]
        staged_paths = [
            path
            for path in rewrite_paths
            if files.exists(self.spark, f"{path}/_STAGED")
        ]
        return [
            path
            for path in staged_paths
            if not files.exists(self.spark, f"{path}/_APPLIED")
        ]

    def _apply(self, copy: str) -> None:
        self._overwrite_partitions(self._scan(copy, [copy]))
        files.touch(self.spark, f"{copy}/_APPLIED")

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        self._write(rows, self.path, "overwrite", partitionOverwriteMode="dynamic")

    def _scan(self, root: str, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .option("basePath", root)
            .parquet(*paths)
            .select(*self.columns)
        )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        gather: bool = False,
        **options: str | int,
    ) -> None:
        rows = conform_to_schema(rows, self.columns)
        if gather:
            # Rebalancing coalesces a small partition into one file, but still splits a large one across many tasks.
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        with _concurrent_file_writers(rows.sparkSession):
            rows.write.partitionBy(*self.partition_by).options(**options).mode(
                mode
            ).parquet(path)
