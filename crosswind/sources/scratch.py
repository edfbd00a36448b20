"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crosswind.parallel import run_concurrently
from crosswind.sources import files


class TempFolder:
    """A uniquely named temporary folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        files.make_folder(spark, self.path)
        self._system, self._location = files.resolve(spark, self.path)

    def discard(self) -> None:
        self._system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on the temporary folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    folder = TempFolder(spark, shared_root(spark), f"crosswind-{label}")
    folder.discard_at_exit()
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted when the application exits."""
    return _create_scratch_folder(spark, label).path


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame and truncate its lineage by writing it to shared storage and reading it back.

    Unlike ``checkpoint()``, this gives the planner accurate size statistics, so later joins can be broadcast safely.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "step"))


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``until`` is true. Each iteration is materialized, then deleted once the next is written."""
    previous_folder = None
    while True:
        folder = _create_scratch_folder(rows.sparkSession, "pass")
        rows = _write_and_reload(rows, folder.path)
        if previous_folder is not None:
            previous_folder.discard()
        if until(rows):
            return rows
        previous_folder, rows = folder, step(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
