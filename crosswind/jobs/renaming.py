"""Migrate the stored history of renamed or misspelled streets to their canonical ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from crosswind.functions.clock import stored_date
from crosswind.jobs.daily import roll_up_lake
from crosswind.parallel import run_concurrently
from crosswind.sources.keyed import day_partitions, require_parquet_table
from crosswind.sources.lake import lake_day_partitions
from crosswind.sources.scratch import materialize
from crosswind.sources.warehouse import Warehouse


def merge_streets(renames: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Replace each ``old_street`` id with its ``new_street`` in a feed's lake, live table and rollup table.

    The lake keeps all rows and records the original id in ``renamed_from``. Key collisions in the live table resolve to
    the latest write, and the rollups are recomputed. Only day partitions that still contain an old id are rewritten,
    so a rerun completes an interrupted run. No other job may write to these tables concurrently.

    If the mapping is small enough to broadcast, the only readings shuffled are the live rows of the mapped streets.
    """
    lake = warehouse.lake(feed)
    live = require_parquet_table(warehouse.live(feed))
    rollups = require_parquet_table(warehouse.rollup(feed))
    renames = _validate_renames(renames)

    def find_days_with_old_ids(df: DataFrame, date_column: Column) -> list[date]:
        return [
            day
            for (day,) in df.join(renames, "street", "left_semi")
            .select(date_column)
            .distinct()
            .collect()
        ]

    def apply_renames(df: DataFrame, **extra_columns: Column) -> DataFrame:
        street = coalesce("new_street", "street")
        return (
            df.join(renames, "street", "left")
            .withColumns({**extra_columns, "street": street})
            .drop("new_street")
        )

    def merge_live_rows(versions: DataFrame) -> DataFrame:
        affected_streets = renames.select("street").union(renames.select("new_street"))
        merged = live.resolve(
            apply_renames(versions.join(affected_streets, "street", "left_semi"))
        )
        return versions.join(affected_streets, "street", "left_anti").unionByName(
            merged.hint("rebalance", "key_date")
        )

    def migrate_batch_layer() -> None:
        original_id = coalesce(
            "renamed_from", when(col("new_street").isNotNull(), col("street"))
        )
        lake_partitions = lake_day_partitions(
            find_days_with_old_ids(lake.read(), stored_date())
        )
        lake.rewrite(
            lake_partitions,
            lambda df: apply_renames(df, renamed_from=original_id),
            gather=False,
        )
        days = find_days_with_old_ids(rollups.versions(), col("key_date"))
        roll_up_lake(feed, warehouse, days)
        rollups.folder.rewrite(
            day_partitions(days),
            lambda versions: rollups.resolve(apply_renames(versions)),
        )

    def migrate_live_table() -> None:
        days = find_days_with_old_ids(live.versions(), col("key_date"))
        live.folder.rewrite(day_partitions(days), merge_live_rows, gather=False)

    run_concurrently(warehouse.spark, [migrate_batch_layer, migrate_live_table])


def _validate_renames(renames: DataFrame) -> DataFrame:
    """Return the distinct ``street`` to ``new_street`` mappings, excluding no-ops.

    Conflicting and chained renames are rejected. With a chain, a rerun would rename the same rows again.
    """
    pairs = renames.select(col("old_street").alias("street"), "new_street")
    changes = materialize(pairs.filter(col("street") != col("new_street")).distinct())
    ids = changes.select("street").union(changes.select("new_street").distinct())
    if conflict := ids.groupBy("street").count().filter("count > 1").first():
        raise ValueError(
            f"{conflict.street!r} is renamed twice, or is both an old and a new id"
        )
    return changes
