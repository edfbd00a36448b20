"""Storage locations for a deployment."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from crosswind.feeds import FEEDS, get_feed
from crosswind.schemas import TableLayout, rejects_table_layout
from crosswind.sources import files
from crosswind.sources.keyed import KeyedTable, ParquetTable
from crosswind.sources.lake import open_lake
from crosswind.sources.partitioned import PartitionedFolder
from crosswind.sources.scratch import scratch_folder
from crosswind.sources.topics import FolderTopic


@dataclass(frozen=True)
class Warehouse:
    """Lakes, tables and streaming checkpoints under one root directory on shared storage."""

    spark: SparkSession
    root: str
    open_serving_table: Callable[[TableLayout], KeyedTable] | None = None
    """Optional factory for storing the live and rollup tables externally, such as in a database."""
    table_names: Mapping[str, str] = field(default_factory=dict)
    """Name overrides for the live and rollup tables, keyed by default name."""

    def __post_init__(self) -> None:
        default_names = [
            layout.name
            for feed in FEEDS.values()
            for layout in (feed.live, feed.rollup)
        ]
        if unknown_names := self.table_names.keys() - set(default_names):
            raise ValueError(
                f"unknown tables {sorted(unknown_names)}; expected some of: {', '.join(default_names)}"
            )
        resolved_names = [self.table_names.get(name, name) for name in default_names]
        if len(set(resolved_names)) < len(resolved_names) or not all(
            name.isidentifier() for name in resolved_names
        ):
            raise ValueError(
                f"the serving tables need four different plain names, not {resolved_names}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def lake(self, feed: str) -> PartitionedFolder:
        return open_lake(self.spark, f"{self.root}/lake/{feed}", feed)

    def table(self, layout: TableLayout) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/tables/{layout.name}", layout)

    def live(self, feed: str) -> KeyedTable:
        return self._serving(get_feed(feed).live)

    def rollup(self, feed: str) -> KeyedTable:
        return self._serving(get_feed(feed).rollup)

    def serving_tables(self) -> list[KeyedTable]:
        return [
            get_table(feed) for get_table in (self.live, self.rollup) for feed in FEEDS
        ]

    def _serving(self, layout: TableLayout) -> KeyedTable:
        resolved_layout = replace(
            layout, name=self.table_names.get(layout.name, layout.name)
        )
        return (self.open_serving_table or self.table)(resolved_layout)

    def rejects(self, job: str) -> ParquetTable:
        return self.table(rejects_table_layout(job))

    def checkpoint(self, table_name: str) -> str:
        """Return the checkpoint path, nested in the target table because neither is valid without the other."""
        return f"{self.root}/tables/{table_name}/_checkpoint"

    def folder_topic(
        self, feed: str, files_per_batch: int | None = None
    ) -> FolderTopic:
        """Return a feed's file-backed topic for use without a broker, creating its directory if needed."""
        path = f"{self.root}/topics/{get_feed(feed).topic}"
        files.make_folder(self.spark, path)
        return FolderTopic(self.spark, path, files_per_batch)

    def register_views(self) -> None:
        """Register current snapshots of both lakes and the four serving tables as temp views for ``spark.sql``."""
        for feed in FEEDS:
            self.lake(feed).read().createOrReplaceTempView(f"{feed}_lake")
        for table in self.serving_tables():
            table.read().createOrReplaceTempView(table.layout.name)
