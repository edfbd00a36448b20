"""Filter and deduplicate readings, and prepare them for serving and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from crosswind.feeds import get_feed
from crosswind.functions.clock import HOUR, date_of, slot_number, timestamp_ntz_literal
from crosswind.functions.traffic import density_score
from crosswind.operators.enrich import with_execution_hour
from crosswind.schemas import READING_KEY, conform_to_schema


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null street or timestamp."""
    return readings.filter(
        col("street").isNotNull() & col("execution_time").isNotNull()
    )


def filter_by_street(df: DataFrame, street: str | None) -> DataFrame:
    """Filter to one street, or return all rows if ``street`` is None."""
    return df if street is None else df.filter(col("street") == street)


def on_day(day: date) -> Column:
    """Return a predicate for readings from midnight on ``day`` (inclusive) to the next midnight (exclusive)."""
    midnight = datetime.combine(day, time.min)
    event_time = col("execution_time")
    return (event_time >= timestamp_ntz_literal(midnight)) & (
        event_time < timestamp_ntz_literal(midnight + timedelta(days=1))
    )


def collect_distinct_dates(readings: DataFrame) -> list[date]:
    """Collect the sorted distinct dates of readings, which must have non-null keys.

    The result is bounded by the date range, not the row count, so it is safe to collect.
    """
    return sorted(day for (day,) in readings.select(date_of()).distinct().collect())


@dataclass(frozen=True)
class HourSet:
    """A set of hours, stored as hours since the epoch. Its size is bounded by the time range, not the row count."""

    numbers: tuple[int, ...]

    @classmethod
    def of(cls, readings: DataFrame) -> HourSet:
        return cls(
            tuple(
                epoch_hour
                for (epoch_hour,) in readings.select(slot_number(HOUR))
                .distinct()
                .collect()
            )
        )

    @property
    def days(self) -> list[date]:
        return sorted(
            {
                date(1970, 1, 1) + timedelta(days=epoch_hour // 24)
                for epoch_hour in self.numbers
            }
        )

    @property
    def of_day(self) -> list[int]:
        return sorted({epoch_hour % 24 for epoch_hour in self.numbers})

    def hold(self) -> Column:
        """Return a predicate for readings that fall within these hours."""
        return slot_number(HOUR).isin(*self.numbers) if self.numbers else lit(False)


def latest_by_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest version.

    Spark plans this as a window group limit on both sides of the shuffle, so a task emits at most one row per key
    regardless of the number of duplicates.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        *[desc(column) for column in version_cols]
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def live_rows(readings: DataFrame) -> DataFrame:
    """Return the live table's state after upserting these readings: the last write per street and second."""
    return latest_by_key(drop_null_keys(readings), READING_KEY, ["seq"])


def latest_per_street(readings: DataFrame) -> DataFrame:
    """Return the latest live row for each street."""
    return latest_by_key(
        drop_null_keys(readings), ["street"], ["execution_time", "seq"]
    )


def to_live_rows(readings: DataFrame, feed: str) -> DataFrame:
    """Enrich readings and conform them to the feed's live table schema, keeping ``seq``."""
    return enriched_to_live_rows(get_feed(feed).enrich(readings), feed)


def enriched_to_live_rows(enriched: DataFrame, feed: str) -> DataFrame:
    """Conform already enriched rows, such as data lake rows, to the feed's live table schema, keeping ``seq``."""
    return conform_to_schema(
        with_execution_hour(enriched), {**get_feed(feed).live.columns, "seq": "bigint"}
    )


def scores(traffic: DataFrame) -> DataFrame:
    """Return each reading's street, timestamp and density ``score`` where all are non-null. Duplicates are kept."""
    scored = drop_null_keys(traffic).select(
        "street", "execution_time", density_score().alias("score")
    )
    return scored.filter(col("score").isNotNull())


def live_scores(traffic: DataFrame) -> DataFrame:
    """Return the street, timestamp and ``score`` of each live row.

    If the last write for a key has a null score, the key is dropped rather than falling back to an earlier write.
    """
    scored = traffic.select(
        "street", "execution_time", "seq", density_score().alias("score")
    )
    return live_rows(scored).filter(col("score").isNotNull()).drop("seq")
