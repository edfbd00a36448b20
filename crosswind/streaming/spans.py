"""Congestion alerts and reporting gap detection, built by sessionizing each street's messages into spans.

Spark's session windows require a watermark and drop late data. Spans are stored in a table instead, and each
micro-batch merges its spans with the existing ones, so even a very late message can extend a span or merge two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.clock import HOUR, MINUTE, date_of, add_seconds, slot_number
from crosswind.functions.traffic import HIGH_DENSITY, density_score
from crosswind.operators.messages import accepted_readings
from crosswind.operators.sequences import with_run_id
from crosswind.schemas import TableLayout
from crosswind.sources.keyed import ParquetTable
from crosswind.sources.scratch import cached
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.runner import is_compaction_due, start_stream

ALERT_SESSION_GAP = 30 * MINUTE
REPORTING_SESSION_GAP = HOUR

_SPAN_SCHEMA = {
    "street": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "messages": "bigint",
    "peak_score": "double",
}

# "absorbed" is a soft-delete flag, set when a span is merged into one that starts earlier.
_STORED_SPAN_SCHEMA = {**_SPAN_SCHEMA, "absorbed": "boolean"}

CONGESTION_ALERTS = TableLayout(
    "congestion_alerts",
    _STORED_SPAN_SCHEMA,
    ("street", "start_time"),
    key_date="end_time",
)
REPORTING_SPANS = TableLayout(
    "reporting_spans",
    _STORED_SPAN_SCHEMA,
    ("street", "start_time"),
    key_date="end_time",
)


def start_congestion_alerts(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize high-density messages by capture time, producing one alert per span. See :func:`read_alerts`."""
    events = _read_event_stream(topic, "execution_time").filter(
        col("score") >= HIGH_DENSITY
    )
    return _start_span_stream(
        events, ALERT_SESSION_GAP, warehouse.table(CONGESTION_ALERTS), warehouse, every
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all alerts with their start and end times, message count and peak score."""
    return _drop_merged_spans(warehouse.table(CONGESTION_ALERTS).read())


def start_silence_watch(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize messages by arrival time to track when each street was reporting. See :func:`read_silences`."""
    return _start_span_stream(
        _read_event_stream(topic, "received_at"),
        REPORTING_SESSION_GAP,
        warehouse.table(REPORTING_SPANS),
        warehouse,
        every,
    )


def read_silences(warehouse: Warehouse) -> DataFrame:
    """Return the gaps between each street's reporting spans. ``resumed_at`` is null for an ongoing gap."""
    spans = _drop_merged_spans(warehouse.table(REPORTING_SPANS).read())
    last_arrival = spans.select(F.max("end_time")).scalar()
    resumed_at = lead("start_time").over(
        Window.partitionBy("street").orderBy("start_time")
    )
    gaps = spans.select(
        "street", col("end_time").alias("silent_since"), resumed_at.alias("resumed_at")
    )
    return gaps.filter(
        col("resumed_at").isNotNull()
        | (add_seconds("silent_since", REPORTING_SESSION_GAP) < last_arrival)
    )


def _read_event_stream(topic: Topic, time_column: str) -> DataFrame:
    readings = accepted_readings(topic.stream(), "traffic")
    return readings.select(
        "street", col(time_column).alias("time"), density_score().alias("score")
    )


def _drop_merged_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(~col("absorbed")).select(*_SPAN_SCHEMA)


def _start_span_stream(
    events: DataFrame,
    gap_seconds: int,
    table: ParquetTable,
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            table.compact(before=batch_id)
        with cached(_preaggregate_spans(batch_df, gap_seconds)) as new_spans:
            start_date = new_spans.select(
                date_of(add_seconds(F.min("start_time"), -gap_seconds))
            ).first()[0]
            if start_date:
                # Read the table as of the previous batch so that retrying this batch is idempotent.
                versions = table.versions(table.days_from(start_date), before=batch_id)
                existing_spans = _drop_merged_spans(
                    table.resolve(
                        _filter_merge_candidates(versions, new_spans, gap_seconds)
                    )
                )
                table.upsert(
                    _merge_spans(new_spans, existing_spans, gap_seconds), batch_id
                )

    return start_stream(events, merge_batch, table.layout.name, warehouse, every)


def _preaggregate_spans(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each street's events into ``gap_seconds`` buckets, since events in one bucket always share a span."""
    buckets = events.groupBy("street", slot_number(gap_seconds, "time")).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        count("*").alias("messages"),
        F.max("score").alias("peak_score"),
    )
    return buckets.select(*_SPAN_SCHEMA)


def _filter_merge_candidates(
    versions: DataFrame, new_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Drop spans that ended too early to merge with a new one. ``end_time`` never decreases across versions."""
    earliest_starts = new_spans.groupBy("street").agg(
        F.min("start_time").alias("earliest")
    )
    return versions.join(earliest_starts, "street").filter(
        add_seconds("end_time", gap_seconds) >= col("earliest")
    )


def _merge_spans(
    new_spans: DataFrame, existing_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the spans created or updated by the merge, plus the existing spans it marks as ``absorbed``."""
    all_spans = new_spans.withColumn("fresh", lit(True)).unionByName(
        existing_spans.withColumn("fresh", lit(False))
    )
    street_window = Window.partitionBy("street").orderBy("start_time", "fresh")
    previous_max_end = F.max("end_time").over(
        street_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = with_run_id(
        all_spans,
        col("start_time") <= add_seconds(previous_max_end, gap_seconds),
        street_window,
    )

    span_window = Window.partitionBy("street", "run").orderBy("start_time", "fresh")
    full_span_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = sessionized.withColumns(
        {
            "end_time": F.max("end_time").over(full_span_window),
            "messages": F.sum("messages").over(full_span_window),
            "peak_score": F.max("peak_score").over(full_span_window),
            "changed": F.max("fresh").over(full_span_window),
            "absorbed": row_number().over(span_window) > 1,
        }
    )
    return merged.filter(col("changed") & ~(col("absorbed") & col("fresh")))
