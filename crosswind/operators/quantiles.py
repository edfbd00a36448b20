"""Exact order statistics from value counts.

Sorting a group's raw rows would send all of a high-volume street's data to one task. Scores, lags and gaps have low
cardinality, so rows are first counted per value, which Spark pre-aggregates map-side, and only the counts are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_percentiles(
    counts: DataFrame, group: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Add each group's ``group_size`` and percentiles to ``counts``, where ``weight`` is the frequency of each value.

    ``percentiles`` maps column names to integer percentages. Uses the nearest-rank method: percentile p is the
    ceil(p * n / 100)-th smallest of the group's n values, so it is always an observed value.
    """
    cumulative_window = Window.partitionBy(*group).orderBy(value)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "_rank": F.sum("weight").over(cumulative_window),
            "group_size": F.sum("weight").over(group_window),
        }
    )
    percentile_cols = {
        name: F.min(
            when(col("_rank") * 100 >= col("group_size") * percent, col(value))
        ).over(group_window)
        for name, percent in percentiles.items()
    }
    return ranked.withColumns(percentile_cols).drop("_rank")
