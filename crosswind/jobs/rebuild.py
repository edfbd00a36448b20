"""Rebuild a lost serving layer from the lakes and topics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from crosswind.jobs.maintenance import merge_messages
from crosswind.operators.readings import enriched_to_live_rows
from crosswind.operators.rollups import roll_up
from crosswind.parallel import run_concurrently
from crosswind.schemas import TableLayout, to_ddl
from crosswind.sources.keyed import FROM_ARCHIVE, FROM_HISTORY, new_generation
from crosswind.sources.lake import IMPORTED
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse

TABLE_DEFINITIONS = TableLayout(
    "table_definitions",
    {"table_name": "string", "columns": "string", "key": "array<string>"},
    key=("table_name",),
)

_CQL_TYPES = {"string": "text", "timestamp_ntz": "timestamp"}


def create_statement(layout: TableLayout, keyspace: str | None = None) -> str:
    """Return the CQL to create a serving table if it is missing, partitioned by street and hour of day or year."""
    partition_key = [
        column
        for column in ("street", "execution_hour", "year")
        if column in layout.key
    ]
    clustering_key = [column for column in layout.key if column not in partition_key]
    columns = "".join(
        f"    {name} {_CQL_TYPES.get(dtype, dtype)},\n"
        for name, dtype in layout.columns.items()
    )
    primary_key = (
        f"PRIMARY KEY (({', '.join(partition_key)}), {', '.join(clustering_key)})"
    )
    name = ".".join(f'"{part}"' for part in (keyspace, layout.name) if part)
    return f"CREATE TABLE IF NOT EXISTS {name} (\n{columns}    {primary_key}\n);"


def rebuild_serving(
    lakes: Mapping[str, DataFrame], topics: Mapping[str, Topic], warehouse: Warehouse
) -> None:
    """Create any missing serving tables, load all four from the lakes, and merge the messages retained in the topics.

    The table definitions are stored in :data:`TABLE_DEFINITIONS`. Topic messages take precedence over restored rows
    regardless of write order, so the job is safe to rerun. The live streams must be stopped while it runs.
    """
    for table in warehouse.serving_tables():
        table.create()

    def restore_live(feed: str) -> None:
        # Imported rows have sequence numbers from another store, which are not comparable with those of archived rows.
        is_imported = col("origin") == IMPORTED
        for predicate, generation in (
            (is_imported, FROM_HISTORY),
            (~is_imported, FROM_ARCHIVE),
        ):
            warehouse.live(feed).upsert(
                enriched_to_live_rows(lakes[feed].filter(predicate), feed), generation
            )
        merge_messages(topics[feed].read(), feed, warehouse)

    def restore_rollups(feed: str) -> None:
        warehouse.rollup(feed).upsert(roll_up(lakes[feed], feed), new_generation())

    restore_tasks = [
        partial(restore, feed)
        for restore in (restore_live, restore_rollups)
        for feed in lakes
    ]
    run_concurrently(
        warehouse.spark, [partial(_store_definitions, warehouse), *restore_tasks]
    )


def _store_definitions(warehouse: Warehouse) -> None:
    layouts = [table.layout for table in warehouse.serving_tables()]
    rows = [
        struct(lit(layout.name), lit(to_ddl(layout.columns)), lit(list(layout.key)))
        for layout in layouts
    ]
    definitions = (
        warehouse.spark.range(1)
        .select(inline(array(*rows)))
        .toDF(*TABLE_DEFINITIONS.columns)
    )
    warehouse.table(TABLE_DEFINITIONS).upsert(definitions, new_generation())
