"""Running vehicle totals per street, with retractions for overwritten readings.

A ledger table stores the current reading for each street and second. Each micro-batch looks up the readings it
replaces and applies only the delta to the totals. Both tables are read as of the previous batch, so a batch that is
retried after a failure computes and writes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crosswind.operators.enrich import with_execution_hour
from crosswind.operators.messages import accepted_readings
from crosswind.operators.readings import HourSet, live_rows
from crosswind.schemas import READING_KEY, VEHICLES, TableLayout
from crosswind.sources.scratch import cached
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.runner import is_compaction_due, start_stream

_SUM_COLUMNS = ("live_rows", *[f"total_{vehicle}" for vehicle in VEHICLES])

VEHICLE_TOTALS = TableLayout(
    "vehicle_totals",
    {"street": "string", **dict.fromkeys(_SUM_COLUMNS, "bigint")},
    key=("street",),
)

# The ledger is stored inside the totals table's directory because neither is valid without the other.
COUNTED_READINGS = TableLayout(
    "vehicle_totals/ledger",
    {
        "street": "string",
        "execution_time": "timestamp_ntz",
        **dict.fromkeys((*VEHICLES, "execution_hour"), "int"),
    },
    key=(*READING_KEY, "execution_hour"),
    key_date="execution_time",
    bulky=True,
)


def start_vehicle_totals(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`VEHICLE_TOTALS` to match the live traffic table's sums without scanning it."""
    totals_table = warehouse.table(VEHICLE_TOTALS)
    ledger_table = warehouse.table(COUNTED_READINGS)

    def update_totals(readings: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            totals_table.compact(before=batch_id)
            ledger_table.compact(before=batch_id)
        with cached(with_execution_hour(live_rows(readings))) as incoming:
            hours = HourSet.of(incoming)
            hour_filter = col("execution_hour").isin(hours.of_day) & hours.hold()
            existing = ledger_table.lookup(
                incoming,
                ledger_table.versions(hours.days, before=batch_id).filter(hour_filter),
            )
            changed_readings = _filter_new_or_updated(incoming, existing)
            deltas = _compute_deltas(changed_readings)
            previous_totals = totals_table.lookup(
                deltas, totals_table.versions(before=batch_id)
            ).select("street", *_SUM_COLUMNS)
            updated_totals = (
                previous_totals.unionByName(deltas)
                .groupBy("street")
                .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
            )
            totals_table.upsert(updated_totals, batch_id)
            ledger_table.upsert(changed_readings, batch_id)

    vehicle_counts = (
        accepted_readings(topic.stream(), "traffic")
        .select(*READING_KEY, "seq", *VEHICLES)
        .fillna(0)
    )
    return start_stream(
        vehicle_counts, update_totals, VEHICLE_TOTALS.name, warehouse, every
    )


def _filter_new_or_updated(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming readings with a new key or a higher ``seq``, attaching any existing reading as ``replaced``."""
    previous_values = existing.select(
        *READING_KEY, struct("seq", *VEHICLES).alias("replaced")
    )
    joined = incoming.join(previous_values, list(READING_KEY), "left")
    return joined.filter(col("replaced").isNull() | (col("seq") > col("replaced.seq")))


def _compute_deltas(changed_readings: DataFrame) -> DataFrame:
    delta_exprs = [
        (F.sum(vehicle) - coalesce(F.sum(f"replaced.{vehicle}"), lit(0))).alias(
            f"total_{vehicle}"
        )
        for vehicle in VEHICLES
    ]
    return changed_readings.groupBy("street").agg(
        count_if(col("replaced").isNull()).alias("live_rows"), *delta_exprs
    )
