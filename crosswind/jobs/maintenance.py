"""Idempotent jobs that load, compact, backfill or repair stored data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    pmod,
    xxhash64,
)

from crosswind.feeds import get_feed
from crosswind.functions.clock import date_of, stored_date
from crosswind.functions.columns import map_lookup
from crosswind.jobs.intake import screened
from crosswind.operators.readings import (
    to_live_rows,
    collect_distinct_dates,
    drop_null_keys,
    latest_by_key,
)
from crosswind.operators.rollups import roll_up
from crosswind.sources.keyed import (
    FROM_HISTORY,
    FROM_TOPIC,
    VERSION_COLUMNS,
    ParquetTable,
    day_partitions,
    new_generation,
    partition_day,
)
from crosswind.sources.lake import (
    BACKFILLED,
    IMPORTED,
    to_lake_rows,
    lake_day_partitions,
    read_days,
)
from crosswind.sources.partitioned import PartitionedFolder
from crosswind.sources.scratch import materialize, materialize_all
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse


def import_history(readings: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Load typed readings from another store into the lake, overwriting the affected day partitions."""
    warehouse.lake(feed).replace(to_lake_rows(readings, feed, IMPORTED))


def load_live_table(readings: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Upsert typed readings into the live table. The highest ``seq`` wins, but topic messages take precedence."""
    warehouse.live(feed).upsert(
        to_live_rows(drop_null_keys(readings), feed), FROM_HISTORY
    )


def load_rollup_table(readings: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Add the derived columns to typed readings from an archive and upsert their rollups."""
    warehouse.rollup(feed).upsert(
        roll_up(get_feed(feed).enrich(readings), feed), new_generation()
    )


def merge_messages(messages: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Merge messages from the feed's topic into the live table, exactly as the live stream would have written them."""
    with screened(
        messages, feed, warehouse.rejects(f"merge_{feed}").insert_new
    ) as readings:
        warehouse.live(feed).upsert(to_live_rows(readings, feed), FROM_TOPIC)


def compact_table(
    table: ParquetTable, file_bytes: int = 128 * 2**20, file_rows: int = 2_000_000
) -> tuple[int, int]:
    """Compact each day partition, keeping only the latest row per key. Return the file counts before and after.

    Each file is sorted by its own task and holds about ``file_bytes`` or ``file_rows``, whichever is reached first. A
    byte limit alone would not bound task size, because rows are many times larger once decompressed. Partitions that
    are already compact are not rewritten. No other job may write to the table concurrently.
    """
    table.folder.recover()
    stats_by_day = {
        partition_day(partition): stats
        for partition, stats in table.folder.inventory().items()
    }
    row_counts = dict(table.versions().groupBy("key_date").count().collect())
    target_files = {
        day: max(stats.bytes // file_bytes, row_counts.get(day, 1) / file_rows)
        for day, stats in stats_by_day.items()
    }
    # Half-full files count as compact, since dropping superseded rows leaves them below the target size.
    fragmented_days = {
        day
        for day, stats in stats_by_day.items()
        if stats.files > ceil(2 * target_files[day]) or stats.writes > 1
    }
    key_counts = (
        table.versions(stats_by_day.keys() - fragmented_days)
        .groupBy("key_date", *table.layout.key)
        .count()
    )
    days = fragmented_days | {
        day
        for (day,) in key_counts.filter("count > 1")
        .select("key_date")
        .distinct()
        .collect()
    }

    def compact_versions(versions: DataFrame) -> DataFrame:
        file_counts = {
            day: max(1, min(ceil(target_files[day]), stats_by_day[day].files - 1))
            for day in days
        }
        file_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        file_id = map_lookup("key_date", file_offsets) + pmod(
            xxhash64(*table.layout.key), map_lookup("key_date", file_counts)
        )
        # Partition by id: hash partitioning would assign several files to some tasks and none to others.
        repartitioned = versions.withColumn(
            "file", file_id.cast("int")
        ).repartitionById(sum(file_counts.values()), "file")
        latest = latest_by_key(
            repartitioned, [*table.layout.key, "key_date", "file"], VERSION_COLUMNS
        )
        return latest.sortWithinPartitions("key_date", *table.folder.sort_by)

    table.folder.rewrite(day_partitions(days), compact_versions, gather=False)
    return sum(stats.files for stats in stats_by_day.values()), sum(
        stats.files for stats in table.folder.inventory().values()
    )


def backfill(topic: Topic, feed: str, before: date, warehouse: Warehouse) -> DataFrame:
    """Append messages missing from the lake for days earlier than ``before``, and refresh their rollup periods.

    Messages are deduplicated against the lake by ``seq``. Only days for which the topic has messages are read.
    Returns the refreshed rollups with counts of total ``observations`` and of the backfilled ``late_rows`` among them.
    """
    lake = warehouse.lake(feed)
    rejects = warehouse.rejects(f"backfill_{feed}")
    with screened(
        topic.read(), feed, rejects.insert_new, date_of() < str(before)
    ) as candidates:
        days = collect_distinct_dates(candidates)
        existing_seqs = (
            read_days(lake, days).filter(col("origin") != IMPORTED).select("seq")
        )
        lake.append(
            to_lake_rows(
                candidates.join(existing_seqs, "seq", "left_anti"), feed, BACKFILLED
            ),
            gather=True,
        )

    # Derive the affected periods from the lake, so that a rerun recovers from a failure after the append.
    late_rows = count_if(col("origin") == BACKFILLED).alias("late_rows")
    periods = roll_up(
        read_days(lake, days), feed, late_rows, count("*").alias("observations")
    )
    refreshed = materialize(periods.filter(col("late_rows") > 0))
    warehouse.rollup(feed).upsert(refreshed, new_generation())
    return refreshed


def repair_lake(
    lake: PartitionedFolder, measure: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Deduplicate the given days of a lake (all days by default), rewriting only those that contain duplicates.

    Duplicates share ``origin`` and ``seq``; separate readings with equal values are kept. Returns a report per
    ``lake_date`` that compares the row count and the mean of ``measure`` before and after deduplication.
    """
    dedup_key = ["seq", "origin", "execution_time", "street"]

    def compute_daily_stats(suffix: str) -> DataFrame:
        by_date = read_days(lake, days).groupBy(stored_date().alias("lake_date"))
        return by_date.agg(
            count("*").alias(f"rows_{suffix}"),
            avg(measure).alias(f"avg_{measure}_{suffix}"),
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        # As long as the duplicate keys are small enough to broadcast, all other rows avoid a shuffle.
        deduplicated = df.join(duplicate_keys, dedup_key, "left_semi").dropDuplicates(
            dedup_key
        )
        return df.join(duplicate_keys, dedup_key, "left_anti").unionByName(deduplicated)

    duplicate_counts = (
        read_days(lake, days).groupBy(*dedup_key).count().filter(col("count") > 1)
    )
    stats_before, duplicate_keys = materialize_all(
        compute_daily_stats("before"), duplicate_counts
    )
    lake.rewrite(
        lake_day_partitions(collect_distinct_dates(duplicate_keys)), deduplicate
    )

    affected = duplicate_keys.groupBy(date_of().alias("lake_date")).agg(
        count_distinct("street").alias("streets_affected")
    )
    report = (
        stats_before.join(compute_daily_stats("after"), "lake_date")
        .join(affected, "lake_date", "left")
        .fillna(0, "streets_affected")
    )
    return report.select(
        "lake_date",
        "rows_before",
        "rows_after",
        "streets_affected",
        f"avg_{measure}_before",
        f"avg_{measure}_after",
    )
