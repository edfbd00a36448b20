"""The batch layer: archive a day of each topic into its lake, and roll that day up for serving."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosswind.functions.clock import timestamp_ntz_literal
from crosswind.jobs.intake import screened
from crosswind.operators.readings import on_day
from crosswind.operators.rollups import roll_up
from crosswind.parallel import run_concurrently
from crosswind.sources.keyed import new_generation
from crosswind.sources.lake import ARCHIVED, IMPORTED, to_lake_rows, read_days
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse


class IncompleteDay(RuntimeError):
    """Raised when overwriting a day in the lake would lose readings that are missing from the topic."""


def archive_day(
    topic: Topic,
    feed: str,
    day: date,
    warehouse: Warehouse,
    append: bool = False,
    protect: bool = False,
    received_since: datetime | None = None,
) -> None:
    """Archive all accepted readings for ``day``, including duplicates. Overwrite the day unless ``append`` is set.

    With ``protect``, raise :class:`IncompleteDay` if overwriting would lose a reading the topic no longer retains; run
    a backfill in that case. ``received_since`` avoids decoding older messages on topics with unlimited retention.
    """
    lake = warehouse.lake(feed)
    rejects = warehouse.rejects(f"archive_{feed}")
    messages = topic.read()
    if received_since:
        messages = messages.filter(
            col("received_at") >= timestamp_ntz_literal(received_since)
        )
    with screened(messages, feed, rejects.insert_new, on_day(day)) as readings:
        if (
            protect
            and not append
            and not _find_rows_missing_from_topic(
                read_days(lake, [day]), readings
            ).isEmpty()
        ):
            raise IncompleteDay(
                f"the {feed} lake has readings of {day} that the topic lacks; backfill it instead"
            )
        (lake.append if append else lake.replace)(
            to_lake_rows(readings, feed, ARCHIVED)
        )
    rejects.compact()


def _find_rows_missing_from_topic(stored: DataFrame, readings: DataFrame) -> DataFrame:
    return stored.join(
        readings,
        (stored["seq"] == readings["seq"]) & (stored["origin"] != IMPORTED),
        "left_anti",
    )


def roll_up_lake(
    feed: str, warehouse: Warehouse, days: Iterable[date] | None = None
) -> None:
    """Compute and upsert the rollups for the given days of a lake (all days by default)."""
    warehouse.rollup(feed).upsert(
        roll_up(read_days(warehouse.lake(feed), days), feed), new_generation()
    )


def run_daily(
    topics: Mapping[str, Topic],
    day: date,
    warehouse: Warehouse,
    protect: bool = False,
    received_since: datetime | None = None,
) -> None:
    """Archive and roll up one day of each feed in ``topics``. Safe to rerun, including after a partial failure."""

    def run_feed(feed: str) -> None:
        archive_day(
            topics[feed],
            feed,
            day,
            warehouse,
            protect=protect,
            received_since=received_since,
        )
        roll_up_lake(feed, warehouse, [day])
        warehouse.rollup(feed).compact()

    run_concurrently(warehouse.spark, [partial(run_feed, feed) for feed in topics])
