"""Feed completeness, timeliness and consistency reports. Mapping arguments map feed names to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log2,
    max_by,
    min_by,
    sha2,
    unhex,
    when,
    xxhash64,
)

from crosswind.feeds import get_feed
from crosswind.functions import clock
from crosswind.functions.columns import any_of, sum_columns
from crosswind.functions.statistics import partial_mean_aggregates, pooled_mean
from crosswind.functions.traffic import density_score
from crosswind.operators.messages import accepted_readings, decode_messages
from crosswind.operators.quantiles import with_percentiles
from crosswind.operators.readings import drop_null_keys
from crosswind.operators.rollups import aggregate_by_slot
from crosswind.operators.sequences import explode_gaps, timestamp_chunks
from crosswind.schemas import READING_KEY, VEHICLES
from crosswind.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

_BUCKETS_PER_DOUBLING = 4
_GAP_UPPER_BOUND = 2**62


def _union_feed_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    reports = [
        report_fn(df, feed).select(lit(feed).alias("feed"), "*")
        for feed, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def compute_message_quality(messages: Mapping[str, DataFrame]) -> DataFrame:
    """Count each hour's messages by first matching status: unreadable, unkeyed, repeated, incomplete, or clean.

    Aggregating on the payload's SHA-256 finds only the first occurrence of each payload. Duplicates are derived by
    subtraction from the hourly total, so a heavily retried payload does not cause skew.
    """

    def build_report(df: DataFrame, feed: str) -> DataFrame:
        with_hour = df.withColumn("hour", clock.slot_number(clock.HOUR, "received_at"))
        is_accepted = col("reject_reason").isNull()
        status = (
            when(col("reject_reason") == "unreadable", "unreadable")
            .when(~is_accepted, "unkeyed")
            .when(
                any_of(col(column).isNull() for column in get_feed(feed).reading),
                "incomplete",
            )
            .otherwise("clean")
        )
        payload_hash = when(is_accepted, unhex(sha2("payload", 256))).alias("digest")
        status_counts = (
            decode_messages(with_hour, feed)
            .groupBy(
                payload_hash, when(~is_accepted, col("hour")), status.alias("grade")
            )
            .agg(min_by("hour", "seq").alias("hour"), count("*").alias("copies"))
            .select(
                "hour",
                "grade",
                when(col("digest").isNull(), col("copies")).otherwise(1).alias("count"),
            )
        )
        totals = with_hour.groupBy("hour").count().withColumn("grade", lit("messages"))

        statuses = ("unreadable", "unkeyed", "incomplete", "clean")
        hourly = (
            status_counts.unionByName(totals)
            .groupBy("hour")
            .pivot("grade", ["messages", *statuses])
            .sum("count")
        )
        return hourly.fillna(0).select(
            clock.slot_start(clock.HOUR, "hour").alias("hour_start"),
            "messages",
            "unreadable",
            "unkeyed",
            (col("messages") - sum_columns(map(col, statuses))).alias("repeated"),
            "incomplete",
            "clean",
        )

    return _union_feed_reports(messages, build_report)


def summarize_late_arrivals(messages: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize arrival lag in seconds per street and day, and count messages received after that day ended."""

    def build_report(df: DataFrame, feed: str) -> DataFrame:
        lag = clock.epoch_seconds("received_at") - clock.epoch_seconds("execution_time")
        missed_daily_run = clock.date_of("received_at") > clock.date_of(
            "execution_time"
        )
        lag_counts = (
            accepted_readings(df, feed)
            .groupBy("street", clock.date_of().alias("reading_date"), lag.alias("lag"))
            .agg(count("*").alias("weight"), count_if(missed_daily_run).alias("missed"))
        )
        group_keys = ["street", "reading_date"]
        return (
            with_percentiles(
                lag_counts, group_keys, "lag", {"median_lag": 50, "p95_lag": 95}
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("weight").alias("messages"),
                F.sum(when(col("lag") < 0, col("weight")).otherwise(0)).alias("ahead"),
                F.sum("missed").alias("missed_by_daily_run"),
                F.max("median_lag").alias("median_lag"),
                F.max("p95_lag").alias("p95_lag"),
                F.max("lag").alias("max_lag"),
            )
        )

    return _union_feed_reports(messages, build_report)


def compute_site_coverage(
    sites: DataFrame, traffic: DataFrame, weather: DataFrame
) -> DataFrame:
    """Report each feed's rows, hours and latest timestamp, plus hours in both feeds, per listed or unlisted street."""
    tables = {"traffic": traffic, "weather": weather}
    is_feed = {feed: col("feed") == feed for feed in tables}
    hourly = aggregate_by_slot(
        _union_feed_reports(tables, lambda df, _: df.select(*READING_KEY)),
        clock.HOUR,
        "hour",
        *[count_if(is_feed[feed]).alias(feed) for feed in tables],
        *[
            F.max(when(is_feed[feed], col("execution_time"))).alias(f"last_{feed}")
            for feed in tables
        ],
    )
    coverage = hourly.groupBy("street").agg(
        *[F.sum(feed).alias(f"{feed}_rows") for feed in tables],
        *[count_if(col(feed) > 0).alias(f"{feed}_hours") for feed in tables],
        count_if(least(*tables) > 0).alias("shared_hours"),
        *[F.max(f"last_{feed}").alias(f"last_{feed}") for feed in tables],
    )
    return (
        sites.select("street", lit(True).alias("listed"))
        .join(coverage, "street", "full")
        .fillna(0)
        .fillna(False)
    )


def detect_feed_outages(
    readings: Mapping[str, DataFrame], min_seconds: int = 600, gap_factor: float = 3
) -> DataFrame:
    """Find gaps in each street's feed that exceed both ``min_seconds`` and ``gap_factor`` times its median gap.

    Most of a street's gap lengths are distinct, so a count per length would be nearly as large as the feed. The exact
    median is computed in two passes instead: first its log-scale bucket, then its value within that bucket.
    """
    gap = col("gap_seconds")
    median_bucket = col("usual_band")
    bucket = floor(log2(gap) * _BUCKETS_PER_DOUBLING)
    collapsed_gap = (
        when(bucket < median_bucket, 0)
        .when(bucket > median_bucket, _GAP_UPPER_BOUND)
        .otherwise(gap)
    )

    def with_median(chunks: DataFrame, value: Column, name: str) -> DataFrame:
        counts = (
            explode_gaps(chunks)
            .groupBy("street", value.alias("value"))
            .agg(count("*").alias("weight"))
        )
        medians = with_percentiles(counts, ["street"], "value", {name: 50}).filter(
            col("value") == col(name)
        )
        return chunks.join(materialize(medians.select("street", name)), "street")

    def build_report(df: DataFrame, _: str) -> DataFrame:
        with_bucket = with_median(
            materialize(timestamp_chunks(drop_null_keys(df))), bucket, "usual_band"
        )
        gaps = explode_gaps(with_median(with_bucket, collapsed_gap, "usual_seconds"))
        return gaps.filter(
            (gap > min_seconds) & (gap > gap_factor * col("usual_seconds"))
        ).select(
            "street",
            clock.from_epoch_seconds(col("second") - gap).alias("last_before"),
            clock.from_epoch_seconds("second").alias("first_after"),
            "gap_seconds",
            "usual_seconds",
        )

    return _union_feed_reports(readings, build_report)


def estimate_feed_cardinality(readings: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct streets and keys per day. The ``all`` period merges the daily sketches."""

    def build_report(df: DataFrame, _: str) -> DataFrame:
        # Hash values first: HLL sketches ignore empty strings, but the empty string is a valid street.
        hashes = {"streets": xxhash64("street"), "live_keys": xxhash64(*READING_KEY)}
        sketches = [
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ]
        daily = (
            drop_null_keys(df)
            .groupBy(clock.date_of().alias("date"))
            .agg(count("*").alias("rows"), *sketches)
        )
        return (
            daily.withColumn(
                "period", explode(array(col("date").cast("string"), lit("all")))
            )
            .groupBy("period")
            .agg(
                F.sum("rows").alias("stored_rows"),
                *[
                    hll_sketch_estimate(hll_union_agg(name)).alias(name)
                    for name in hashes
                ],
            )
        )

    return _union_feed_reports(readings, build_report)


def reconcile_layers(traffic_messages: DataFrame) -> DataFrame:
    """Compare the lake (every message) with the live table (one row per key), per street and day."""

    def has_conflict(column: str) -> Column:
        partly_null = count(column).between(1, count("*") - 1)
        return partly_null | (F.min(column) < F.max(column))

    readings = accepted_readings(traffic_messages, "traffic").withColumn(
        "score", density_score()
    )
    key_stats = readings.groupBy(*READING_KEY).agg(
        count("*").alias("messages"),
        any_of(map(has_conflict, VEHICLES)).alias("conflicting"),
        max_by("score", "seq").alias("live_score"),
        *partial_mean_aggregates("score"),
    )
    return key_stats.groupBy("street", clock.date_of().alias("reading_date")).agg(
        F.sum("messages").alias("lake_rows"),
        count("*").alias("live_rows"),
        count_if("conflicting").alias("conflicting_times"),
        pooled_mean("score").alias("lake_mean_score"),
        avg("live_score").alias("live_mean_score"),
    )


def site_freshness(
    sites: DataFrame,
    readings: Mapping[str, DataFrame],
    as_of: datetime,
    look_back: timedelta,
) -> DataFrame:
    """Classify each site's feeds as ``live`` (has a reading since ``as_of - look_back``), ``stale`` or ``never``."""
    as_of_time = clock.timestamp_ntz_literal(as_of)
    event_time = col("execution_time")
    recent_rows = coalesce("recent_rows", lit(0))
    status = (
        when(recent_rows > 0, "live")
        .when(col("last_time").isNull(), "never")
        .otherwise("stale")
    )

    def build_report(feed: str) -> DataFrame:
        recent = count_distinct(
            when(event_time >= as_of_time - lit(look_back), event_time)
        ).alias("recent_rows")
        street_stats = (
            readings[feed]
            .groupBy("street")
            .agg(F.max(event_time).alias("last_time"), recent)
        )
        return sites.join(street_stats, "street", "left").select(
            "street",
            lit(feed).alias("feed"),
            as_of_time.alias("as_of"),
            "last_time",
            (clock.epoch_seconds(as_of_time) - clock.epoch_seconds("last_time")).alias(
                "age_seconds"
            ),
            recent_rows.alias("recent_rows"),
            status.alias("status"),
        )

    return reduce(DataFrame.union, map(build_report, readings))
