"""Full-history dashboard summaries, stored per street and day so that a refresh reads only changed partitions.

Each summary partition stores the fingerprint of its source files. Database tables do not expose which days have
changed, so they are read in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswind.functions.columns import map_lookup
from crosswind.operators import panels
from crosswind.operators.readings import latest_by_key
from crosswind.sources.keyed import (
    VERSION_COLUMNS,
    ParquetTable,
    day_partitions,
    partition_day,
)
from crosswind.sources.partitioned import PartitionedFolder
from crosswind.sources.scratch import materialize
from crosswind.sources.warehouse import Warehouse


def vehicle_statistics(warehouse: Warehouse) -> DataFrame:
    """Return the total and mean of each vehicle count per street, over the whole live traffic table."""
    table = warehouse.live("traffic")
    if not isinstance(table, ParquetTable):
        return materialize(panels.vehicle_statistics(table.read()))
    daily_sums = _refresh_daily_summary(
        table, lambda versions: panels.vehicle_sums(table.resolve(versions), "key_date")
    )
    return panels.merge_vehicle_sums(daily_sums)


def newest_weather(warehouse: Warehouse) -> DataFrame:
    """Return the latest row for each street in the live weather table."""
    table = warehouse.live("weather")
    if not isinstance(table, ParquetTable):
        return latest_by_key(table.read(), ["street"], ["execution_time"])
    # Select the latest version of the latest key in one step to avoid shuffling all the other keys.
    daily_latest = _refresh_daily_summary(
        table,
        lambda df: latest_by_key(
            df, ["street", "key_date"], ["execution_time", *VERSION_COLUMNS]
        ),
    )
    return latest_by_key(daily_latest, ["street"], ["execution_time"])


def _refresh_daily_summary(
    table: ParquetTable, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Refresh and return the table's summary. It is stored in the table's folder, as it is invalid without the table."""
    columns = {**dict(summarize(table.versions([])).dtypes), "fingerprint": "bigint"}
    summary = PartitionedFolder(
        table.folder.spark, f"{table.folder.path}/_summary", columns, ("key_date",)
    )
    # Files are listed before they are read, so rows that arrive in between mark the day as changed on the next refresh.
    current_fingerprints = {
        partition_day(name): stats.fingerprint
        for name, stats in table.folder.inventory().items()
    }
    stored_fingerprints = dict(
        summary.read().groupBy("key_date").agg(F.max("fingerprint")).collect()
    )
    if changed := {
        day: fingerprint
        for day, fingerprint in current_fingerprints.items()
        if stored_fingerprints.get(day) != fingerprint
    }:
        updates = summarize(table.versions(changed)).withColumn(
            "fingerprint", map_lookup("key_date", changed)
        )
        summary.replace(updates.hint("rebalance", "key_date"))
    return summary.read(day_partitions(current_fingerprints))
