"""Readers that expose a data directory's input tables to the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.feeds import FEEDS
from crosswind.sources.tables import read_table, table_path
from crosswind.sources.topics import FolderTopic


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")


def read_feed_tables(
    spark: SparkSession, data_dir: str, table_suffix: str
) -> dict[str, DataFrame]:
    """Read each feed's ``readings`` or ``messages`` table, keyed by feed name."""
    return {
        feed: read_table(spark, data_dir, f"{feed}_{table_suffix}") for feed in FEEDS
    }


def topic(spark: SparkSession, data_dir: str, feed: str) -> FolderTopic:
    """Return a topic backed by the feed's table of retained messages."""
    return FolderTopic(spark, table_path(data_dir, f"{feed}_messages"))
