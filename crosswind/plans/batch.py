"""Queries for the batch layer and its table maintenance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from crosswind.analytics.street_names import find_normalization_renames
from crosswind.feeds import FEEDS
from crosswind.functions.clock import stored_date
from crosswind.jobs import daily, maintenance, rebuild, renaming
from crosswind.operators.readings import drop_null_keys
from crosswind.operators.rollups import aggregate_by_period
from crosswind.parallel import run_concurrently
from crosswind.plans import inputs
from crosswind.schemas import (
    LIVE_TRAFFIC,
    OBJECTS,
    TRAFFIC_ROLLUP,
    VEHICLE_MEANS,
    WEATHER_MEASURES,
)
from crosswind.sources.keyed import FROM_TOPIC, KeyedTable
from crosswind.sources.lake import IMPORTED, PROVENANCE_COLUMNS, to_lake_rows
from crosswind.sources.tables import read_table
from crosswind.sources.warehouse import Warehouse

# Default dates: the range covered by the message tables.
FIRST_RETAINED_DAY = date(2025, 1, 6)
LAST_RETAINED_DAY = date(2025, 1, 7)

REBUILT_TABLES = {
    "live_traffic": "stream_traffic_table",
    "live_weather": "stream_weather_table",
    "traffic_rollup": "batch_traffic_table",
    "weather_rollup": "batch_weather_table",
}

_PERIOD_KEY = ["street", "rollup_date", "part_of_day"]


def _archive_day(spark: SparkSession, data_dir: str, feed: str, day: date) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    daily.archive_day(inputs.topic(spark, data_dir, feed), feed, day, warehouse)
    return warehouse.lake(feed).read().drop(*PROVENANCE_COLUMNS)


def _stored_rollups(readings: DataFrame, feed: str) -> DataFrame:
    warehouse = Warehouse.temporary(readings.sparkSession)
    maintenance.load_rollup_table(readings, feed, warehouse)
    return warehouse.rollup(feed).read()


def archive_traffic(
    spark: SparkSession, data_dir: str, day: date = FIRST_RETAINED_DAY
) -> DataFrame:
    """Archive one day of the traffic topic and return the lake table."""
    return _archive_day(spark, data_dir, "traffic", day)


def archive_weather(
    spark: SparkSession, data_dir: str, day: date = FIRST_RETAINED_DAY
) -> DataFrame:
    """Archive one day of the weather topic and return the lake table."""
    return _archive_day(spark, data_dir, "weather", day)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean and peak vehicle counts per street and part of day, and return the rollup table."""
    return _stored_rollups(inputs.traffic(spark, data_dir), "traffic")


def weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 19 weather measures per street and part of day, and return the rollup table."""
    return _stored_rollups(inputs.weather(spark, data_dir), "weather")


def run_daily(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (FIRST_RETAINED_DAY, LAST_RETAINED_DAY, FIRST_RETAINED_DAY),
) -> DataFrame:
    """Run the daily job for each of ``days`` (the default includes a rerun) and return the joined rollup tables."""
    warehouse = Warehouse.temporary(spark)
    topics = {feed: inputs.topic(spark, data_dir, feed) for feed in FEEDS}
    for day in days:
        daily.run_daily(topics, day, warehouse)
    joined = (
        warehouse.rollup("traffic")
        .read()
        .join(warehouse.rollup("weather").read(), list(TRAFFIC_ROLLUP.key), "full")
    )
    return joined.select(
        "street",
        stored_date().alias("rollup_date"),
        "part_of_day",
        *VEHICLE_MEANS,
        "max_motorcycle_count",
        "avg_temperature",
        "max_temperature",
        "avg_humidity",
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the traffic topic into a live table of the stored readings and return it with each key's outcome."""
    warehouse = Warehouse.temporary(spark)
    maintenance.load_live_table(inputs.traffic(spark, data_dir), "traffic", warehouse)
    maintenance.merge_messages(
        inputs.topic(spark, data_dir, "traffic").read(), "traffic", warehouse
    )
    merged = warehouse.table(LIVE_TRAFFIC).read_outcomes(FROM_TOPIC)
    return merged.select("street", "execution_time", *OBJECTS, "outcome")


def _run_backfill(
    spark: SparkSession, data_dir: str, feed: str, before: date
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    maintenance.import_history(
        read_table(spark, data_dir, f"{feed}_readings"), feed, warehouse
    )
    return maintenance.backfill(
        inputs.topic(spark, data_dir, feed), feed, before, warehouse
    )


def late_data_backfill(
    spark: SparkSession, data_dir: str, before: date = FIRST_RETAINED_DAY
) -> DataFrame:
    """Backfill late traffic messages into a lake of the stored readings and return the periods with new rows."""
    return _run_backfill(spark, data_dir, "traffic", before).select(
        *_PERIOD_KEY, "late_rows", "observations", *VEHICLE_MEANS
    )


def weather_late_data_backfill(
    spark: SparkSession, data_dir: str, before: date = FIRST_RETAINED_DAY
) -> DataFrame:
    """Backfill late weather messages into a lake of the stored readings and return the periods with new rows."""
    measures = [col(measure).cast("float") for measure in WEATHER_MEASURES]
    return _run_backfill(spark, data_dir, "weather", before).select(
        *_PERIOD_KEY, "late_rows", "observations", *measures
    )


def live_table_compaction(
    spark: SparkSession, data_dir: str, feed: str = "traffic", batches: int = 10
) -> DataFrame:
    """Load a live table in simulated micro-batches, compact it, and return it with file counts before and after."""
    warehouse = Warehouse.temporary(spark)
    readings = drop_null_keys(read_table(spark, data_dir, f"{feed}_readings"))
    probabilities = [batch / batches for batch in range(1, batches)]
    seq_bounds = (
        readings.select("seq").distinct().approxQuantile("seq", probabilities, 0.001)
    )
    bound_filters = [
        lit(True),
        *[col("seq") > int(bound) for bound in seq_bounds],
        lit(False),
    ]
    for above_lower, above_upper in pairwise(bound_filters):
        maintenance.load_live_table(
            readings.filter(above_lower & ~above_upper), feed, warehouse
        )
    table = warehouse.table(FEEDS[feed].live)
    before, after = (
        lit(file_count).cast("bigint")
        for file_count in maintenance.compact_table(table)
    )
    return table.read().withColumns({"files_before": before, "files_after": after})


def merge_streets(
    spark: SparkSession, data_dir: str, renames: DataFrame | None = None
) -> DataFrame:
    """Load the traffic readings, merge the history of misspelled streets into their sites, and return all periods."""
    warehouse = Warehouse.temporary(spark)
    readings = inputs.traffic(spark, data_dir)
    loaders = (
        maintenance.import_history,
        maintenance.load_live_table,
        maintenance.load_rollup_table,
    )
    run_concurrently(
        spark, [partial(loader, readings, "traffic", warehouse) for loader in loaders]
    )
    renames = (
        find_normalization_renames(readings, inputs.sites(spark, data_dir))
        if renames is None
        else renames
    )
    renaming.merge_streets(renames, "traffic", warehouse)

    counts = count("*").alias("observations"), count("renamed_from").alias("moved_rows")
    archived = aggregate_by_period(warehouse.lake("traffic").read(), *counts)
    live = aggregate_by_period(
        warehouse.live("traffic").read(), count("*").alias("live_rows")
    )
    rollups = (
        warehouse.rollup("traffic").read().withColumn("rollup_date", stored_date())
    )
    return archived.join(live, _PERIOD_KEY, "full").join(
        rollups.select(*_PERIOD_KEY, *VEHICLE_MEANS), _PERIOD_KEY, "full"
    )


def serving_rebuild(
    spark: SparkSession, data_dir: str, table_names: Mapping[str, str] = REBUILT_TABLES
) -> DataFrame:
    """Rebuild the four serving tables from the stored readings and topics, and summarize each by street and day."""
    warehouse = replace(Warehouse.temporary(spark), table_names=table_names)
    readings = inputs.read_feed_tables(spark, data_dir, "readings")
    lakes = {feed: to_lake_rows(readings[feed], feed, IMPORTED) for feed in FEEDS}
    rebuild.rebuild_serving(
        lakes, {feed: inputs.topic(spark, data_dir, feed) for feed in FEEDS}, warehouse
    )

    def summarize_table(table: KeyedTable, measure: str) -> DataFrame:
        reading_date = expr(table.layout.key_date).cast("date").alias("reading_date")
        grouped = table.read().groupBy(
            lit(table.layout.name).alias("table_name"), "street", reading_date
        )
        return grouped.agg(
            count("*").alias("stored_rows"), avg(measure).alias("mean_value")
        )

    measures = ("car", "temperature", "car_per_observation", "avg_temperature")
    return reduce(
        DataFrame.union, map(summarize_table, warehouse.serving_tables(), measures)
    )


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a lake of the weather readings and return the per-day repair report."""
    warehouse = Warehouse.temporary(spark)
    maintenance.import_history(inputs.weather(spark, data_dir), "weather", warehouse)
    return maintenance.repair_lake(warehouse.lake("weather"), measure="humidity")
