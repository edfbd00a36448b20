"""Time series analysis of density scores, deduplicated by street and second (last write wins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from crosswind.functions import clock
from crosswind.functions.traffic import DENSITY_CLASSES, HIGH_DENSITY, traffic_density
from crosswind.operators.quantiles import with_percentiles
from crosswind.operators.readings import live_scores
from crosswind.operators.rollups import aggregate_by_slot
from crosswind.operators.sequences import (
    BLOCK_KEY,
    with_day_blocks,
    drop_block_overlap,
    find_runs,
)
from crosswind.sources.scratch import materialize

# Maximum time a reading is carried forward when its street has no newer reading.
MAX_HOLD_SECONDS = 30 * clock.MINUTE


def find_congestion_episodes(
    traffic: DataFrame, max_gap: int = MAX_HOLD_SECONDS, min_readings: int = 2
) -> DataFrame:
    """Find runs of high-density readings. A reading below the threshold or a gap over ``max_gap`` seconds ends a run."""
    episodes = find_runs(
        live_scores(traffic),
        when(col("score") >= HIGH_DENSITY, True),
        min_readings,
        max_gap,
    )
    return episodes.select(
        "street",
        "start_time",
        "end_time",
        (clock.epoch_seconds("end_time") - clock.epoch_seconds("start_time")).alias(
            "duration_seconds"
        ),
        "readings",
        "peak_score",
        (col("total_score") / col("readings")).alias("mean_score"),
    )


def compute_time_in_density_class(
    traffic: DataFrame, max_hold: int = MAX_HOLD_SECONDS
) -> DataFrame:
    """Sum the seconds in each density class per street and day, forward-filling readings up to ``max_hold`` seconds."""
    second = col("second")
    day_start = col("block") * clock.DAY
    next_reading_second = lead(second).over(
        Window.partitionBy(*BLOCK_KEY).orderBy(second)
    )
    duration = least(
        next_reading_second, second + max_hold, day_start + clock.DAY
    ) - greatest(second, day_start)
    intervals = with_day_blocks(live_scores(traffic), max_hold).withColumns(
        {"held": duration, "density": traffic_density("score")}
    )

    class_seconds = [
        F.sum(when(col("density") == name, col("held")).otherwise(0)).alias(
            f"{name}_seconds"
        )
        for name in DENSITY_CLASSES
    ]
    weighted_score = (F.sum(col("score") * col("held")) / F.sum("held")).alias(
        "weighted_score"
    )
    daily_stats = (
        intervals.filter(col("held") > 0)
        .groupBy(*BLOCK_KEY)
        .agg(*class_seconds, weighted_score)
    )
    reading_date = clock.date_of(clock.slot_start(clock.DAY, "block")).alias(
        "reading_date"
    )
    return daily_stats.select(
        "street", reading_date, *daily_stats.drop(*BLOCK_KEY).columns
    )


def detect_anomalies(
    traffic: DataFrame, mad_threshold: float = 6, min_readings: int = 8
) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations (MAD) from their group's median.

    Readings are grouped by street, hour of day and weekend flag. Medians are computed from counts per group and
    score, so no single task has to hold all of a group's readings.
    """
    time_columns = {
        "hour_of_day": F.hour("execution_time"),
        "weekend": clock.is_weekend("execution_time"),
    }
    group_keys = ["street", *time_columns]
    readings = materialize(live_scores(traffic)).withColumns(time_columns)
    counts = readings.groupBy(*group_keys, "score").agg(count("*").alias("weight"))

    score = col("score")
    median = col("usual_score")
    mad = col("spread")
    score_stats = with_percentiles(counts, group_keys, "score", {"usual_score": 50})
    score_stats = score_stats.withColumn("deviation", F.abs(score - median))
    outliers = with_percentiles(
        score_stats, group_keys, "deviation", {"spread": 50}
    ).filter(
        (col("group_size") >= min_readings)
        & (mad > 0)
        & (col("deviation") > mad_threshold * mad)
    )
    return (
        readings.join(materialize(outliers), [*group_keys, "score"])
        .withColumn("direction", when(score > median, "above").otherwise("below"))
        .select(
            "street", "execution_time", "score", "usual_score", "spread", "direction"
        )
    )


def add_rolling_scores(traffic: DataFrame) -> DataFrame:
    """Add the rolling 10-minute count and mean and the rolling 60-minute mean and maximum to each reading.

    Spark recomputes a sliding frame from scratch for every row, up to 3,600 steps each on a busy street. Only expanding
    frames are used here, which take one step per row. Rolling sums are differences of cumulative sums, and are exact
    because scores are multiples of 0.5. The rolling maximum is the greater of the maximum so far in the current hour
    and the maximum over the part of the previous hour that is still in the window (van Herk, 1992).
    """
    score = col("score")
    hour = floor(col("second") / clock.HOUR)
    asc_window = Window.partitionBy(*BLOCK_KEY).orderBy("second")
    desc_window = Window.partitionBy(*BLOCK_KEY).orderBy(desc("second"))

    def rolling_total(aggregate: Column, seconds: int) -> Column:
        expired = aggregate.over(
            asc_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        )
        return aggregate.over(asc_window) - coalesce(expired, lit(0))

    blocks = with_day_blocks(live_scores(traffic), clock.HOUR).withColumns(
        {
            "readings_10m": rolling_total(count("*"), 10 * clock.MINUTE),
            "total_10m": rolling_total(F.sum(score), 10 * clock.MINUTE),
            "mean_60m": rolling_total(F.sum(score), clock.HOUR)
            / rolling_total(count("*"), clock.HOUR),
            "latest_hour": F.max(struct(hour.alias("rank"), score)).over(asc_window),
            "earliest_hour": F.max(struct((-hour).alias("rank"), score)).over(
                desc_window.rangeBetween(Window.unboundedPreceding, clock.HOUR)
            ),
        }
    )
    previous_hour_max = when(
        -col("earliest_hour.rank") < hour, col("earliest_hour.score")
    )
    return drop_block_overlap(
        blocks.withColumn("max_60m", greatest("latest_hour.score", previous_hour_max))
    ).select(
        "street",
        "execution_time",
        "score",
        "readings_10m",
        (col("total_10m") / col("readings_10m")).alias("mean_10m"),
        "mean_60m",
        "max_60m",
    )


def downsample(traffic: DataFrame, period: int = clock.PERIOD) -> DataFrame:
    """Keep the first, last, lowest and highest reading of each period (M4; Jugel et al., 2014), earliest on ties."""
    time = col("execution_time")
    score = col("score")
    point = struct(time, score)
    aggregates = {
        "first": F.min(point),
        "last": F.max(point),
        "lowest": min_by(point, struct(score, time)),
        "highest": min_by(point, struct(-score, time)),
    }
    periods = aggregate_by_slot(
        live_scores(traffic),
        period,
        "period",
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return periods.withColumn(
        "point", explode(array_distinct(array(*aggregates)))
    ).select(
        "street",
        "point.execution_time",
        clock.slot_start(period, "period").alias("period_start"),
        "point.score",
        *[(col("point") == col(name)).alias(f"is_{name}") for name in aggregates],
    )
