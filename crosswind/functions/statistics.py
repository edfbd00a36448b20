"""Statistical aggregates that need extra handling on top of Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, stddev_pop, try_divide, when

from crosswind.functions.columns import as_column


def partial_mean_aggregates(*columns: str) -> list[Column]:
    """Return each column's sum and count, which :func:`pooled_mean` combines into a mean at any coarser grain."""
    return [
        expr
        for name in columns
        for expr in (
            F.sum(name).alias(f"{name}_sum"),
            count(name).alias(f"{name}_count"),
        )
    ]


def pooled_mean(column: str) -> Column:
    """Compute the mean of the underlying rows from :func:`partial_mean_aggregates`, rather than a mean of means."""
    return try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def correlation(x: Column | str, y: Column | str, min_pairs: int) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if there are too few or either column is constant.

    Constant columns are detected by comparing min and max, because floating-point error can give them a variance
    slightly above zero.
    """
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    is_defined = (count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
