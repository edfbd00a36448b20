"""A city-wide traffic index that is robust to outages of high- or low-traffic cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit

from crosswind.functions import clock
from crosswind.operators.rollups import hourly_scores
from crosswind.sources.scratch import cached, materialize

# Broadcast an index of up to this many hours (a few megabytes). Larger ones use a shuffle join.
MAX_BROADCAST_HOURS = 200_000


def city_traffic_index(traffic: DataFrame, iterations: int = 10) -> DataFrame:
    """Model each street-hour mean score as street level times hourly index, using iterative proportional fitting.

    The index is normalized to a mean of 1. Cells stay partitioned by street, so iterations shuffle only hourly sums.
    """
    positive_scores = (
        hourly_scores(traffic)
        .filter(col("mean_score") > 0)
        .select("street", "hour", "mean_score")
    )
    street_window = Window.partitionBy("street")
    street_level = F.sum("mean_score").over(street_window) / F.sum(
        "traffic_index"
    ).over(street_window)
    hourly_aggs = (
        count("*").alias("streets"),
        (F.sum("mean_score") / F.sum("level")).alias("traffic_index"),
    )

    with cached(
        positive_scores.repartition("street").sortWithinPartitions("street")
    ) as cells:
        can_broadcast = cells.select("hour").distinct().count() <= MAX_BROADCAST_HOURS
        cells_with_index = cells.withColumn("traffic_index", lit(1.0))
        for _ in range(iterations):
            hourly_index = (
                cells_with_index.withColumn("level", street_level)
                .groupBy("hour")
                .agg(*hourly_aggs)
            )
            cells_with_index = cells.join(
                broadcast(hourly_index) if can_broadcast else hourly_index, "hour"
            )
        hourly_index = materialize(hourly_index)

    mean_index = hourly_index.select(avg("traffic_index")).scalar()
    return hourly_index.select(
        clock.slot_start(clock.HOUR, "hour").alias("hour_start"),
        "streets",
        (col("traffic_index") / mean_index).alias("traffic_index"),
    )
