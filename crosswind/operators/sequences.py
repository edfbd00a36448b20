"""Order-dependent operations on readings that avoid processing a street's entire history in one task.

Readings are partitioned into blocks by street and day. With one reading per street and second, as in the live tables,
a block has at most 86,400 rows, regardless of skew. Sequences that cross midnight are handled by replicating a short
overlap into the next block, or by merging the few rows at the block boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    last,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crosswind.functions.clock import DAY, date_of, epoch_seconds

BLOCK_KEY = ("street", "block")
GAPS_PER_CHUNK = 256


def with_day_blocks(readings: DataFrame, look_back: int = 0) -> DataFrame:
    """Add ``second`` (see :func:`epoch_seconds`) and the day number, ``block``.

    Readings in the last ``look_back`` seconds of a day are replicated into the next block, so a window over a block
    can look back that far from each original row. :func:`drop_block_overlap` removes the replicated rows.
    """
    if not 0 <= look_back <= DAY:
        raise ValueError(
            f"the look-back must be between 0 and {DAY} seconds, not {look_back}"
        )
    second = col("second")
    block = floor(second / DAY)
    if look_back:
        block = explode(sequence(block, floor((second + look_back) / DAY)))
    return readings.withColumn("second", epoch_seconds()).withColumn("block", block)


def drop_block_overlap(blocks: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by :func:`with_day_blocks`."""
    return blocks.filter(col("second") >= col("block") * DAY).drop("block", "second")


def timestamp_chunks(readings: DataFrame) -> DataFrame:
    """Collect the distinct timestamps of each ``street`` into short ascending arrays, ``seconds``.

    Each chunk starts with the last timestamp of the previous one, so every gap falls in exactly one chunk. Arrays are
    far more compact than individual rows, so store and join them before calling :func:`explode_gaps`.
    """
    # A scan partition has too many distinct timestamps to deduplicate in memory. Rebalancing produces fixed-size
    # partitions, even from a single skewed block, and each of them emits just one set of seconds per block.
    rebalanced = readings.select(
        "street", "execution_time", date_of().alias("date")
    ).hint("rebalance", "street", "date")
    blocks = (
        with_day_blocks(rebalanced)
        .groupBy(*BLOCK_KEY)
        .agg(sort_array(collect_set("second")).alias("seconds"))
    )

    chunk_starts = sequence(lit(1), size("seconds"), lit(GAPS_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("seconds", start, GAPS_PER_CHUNK + 1)
    )
    intraday_chunks = blocks.select("street", explode(chunks).alias("seconds"))

    bounds = blocks.select(
        *BLOCK_KEY,
        array_min("seconds").alias("opening"),
        array_max("seconds").alias("closing"),
    )
    prev_block_end = lag("closing").over(Window.partitionBy("street").orderBy("block"))
    cross_day_chunks = bounds.select(
        "street", array_compact(array(prev_block_end, "opening")).alias("seconds")
    )
    return intraday_chunks.unionByName(cross_day_chunks)


def explode_gaps(chunks: DataFrame) -> DataFrame:
    """Explode :func:`timestamp_chunks` into one row per consecutive pair: the later ``second`` and ``gap_seconds``."""
    consecutive_pairs = arrays_zip(
        *[F.slice("seconds", start, size("seconds") - 1) for start in (2, 1)]
    )
    exploded = chunks.select(
        *chunks.drop("seconds").columns,
        inline(consecutive_pairs).alias("second", "previous"),
    )
    return exploded.withColumn("gap_seconds", col("second") - col("previous")).drop(
        "previous"
    )


def with_run_id(df: DataFrame, continues_run: Column, window: WindowSpec) -> DataFrame:
    """Add ``run``, an ID that increments over ``window`` at each row where ``continues_run`` is false or null."""
    flagged = df.withColumn("_starts", ~coalesce(continues_run, lit(False)))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("run", count_if("_starts").over(running_window)).drop(
        "_starts"
    )


def find_runs(
    readings: DataFrame, state: Column, min_length: int, max_gap: int | None = None
) -> DataFrame:
    """Find the maximal runs of consecutive readings that share a non-null ``state`` (gaps and islands).

    ``readings`` must be unique per street and timestamp, and have a ``score``. A null state ends a run, as does a gap
    of more than ``max_gap`` seconds. Returns one row per run of at least ``min_length`` readings, with ``street``,
    ``state``, ``start_time``, ``end_time``, ``readings``, ``peak_score`` and ``total_score``.
    """

    def continues_previous(window: WindowSpec, start: Column, end: Column) -> Column:
        same_state = col("state") == lag("state").over(window)
        return (
            same_state
            if max_gap is None
            else same_state & (start - lag(end).over(window) <= max_gap)
        )

    second = col("second")
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("second")
    flagged = with_day_blocks(
        readings.select("street", "execution_time", "score", state.alias("state"))
    ).withColumns(
        {
            "opens": lag(second).over(block_window).isNull(),
            "closes": lead(second).over(block_window).isNull(),
            "continues": continues_previous(block_window, second, second),
            "repeats": col("state") == lead("state").over(block_window),
        }
    )
    is_boundary = col("opens") | col("closes")
    has_state = col("state").isNotNull()
    meets_min_length = col("readings") >= min_length
    is_candidate = has_state if min_length <= 1 else col("continues") | col("repeats")

    # Always keep boundary readings: even as single-row segments, they stop the runs on either side from merging.
    segments = (
        with_run_id(
            flagged.filter(is_candidate | is_boundary), col("continues"), block_window
        )
        .groupBy(*BLOCK_KEY, "run", "state")
        .agg(
            F.min("execution_time").alias("start_time"),
            F.max("execution_time").alias("end_time"),
            count("*").alias("readings"),
            F.max("score").alias("peak_score"),
            F.sum("score").alias("total_score"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
        .filter(meets_min_length | is_boundary)
    )

    # A street's boundary segments (at most two per day) share one window partition. The rest are already complete runs.
    keyed_segments = segments.withColumn("lane", when(~is_boundary, col("block")))
    merge_window = Window.partitionBy("street", "lane").orderBy("start_time")
    continues_run = col("opens") & continues_previous(
        merge_window, epoch_seconds("start_time"), epoch_seconds("end_time")
    )
    return (
        with_run_id(keyed_segments, continues_run, merge_window)
        .groupBy("street", "lane", "run", "state")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.max("peak_score").alias("peak_score"),
            F.sum("total_score").alias("total_score"),
        )
        .filter(has_state & meets_min_length)
        .drop("lane", "run")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, tolerance: int, output_col: str
) -> DataFrame:
    """Attach the street's latest right row at or before each left row, as the struct ``output_col``.

    The struct is null if that row is more than ``tolerance`` seconds old. Both sides must be unique per street and
    timestamp. They are unioned and sorted once, which avoids generating candidate pairs.
    """
    right_struct = struct(*right.drop("street").columns)
    tagged_right = right.select(
        "street",
        "execution_time",
        right_struct.alias(output_col),
        lit(False).alias("_is_left"),
    )
    unioned = left.withColumn("_is_left", lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    blocks = with_day_blocks(unioned, tolerance)

    running_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("second", "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = blocks.withColumn(
        output_col, last(output_col, ignorenulls=True).over(running_window)
    ).filter("_is_left")
    age = col("second") - epoch_seconds(col(output_col)["execution_time"])
    return drop_block_overlap(
        matched.withColumn(output_col, when(age <= tolerance, col(output_col)))
    ).drop("_is_left")
