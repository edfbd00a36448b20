"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small, static mapping, returning null if the key is missing."""
    return try_element_at(
        create_map(*[lit(item) for entry in mapping.items() for item in entry]),
        as_column(key),
    )


def bucketize(
    value: Column | str, bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bucket a value by exclusive upper bounds. Nulls and values not below any bound get the last label."""
    value = as_column(value)
    case_expr = when(value < bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:-1], strict=True):
        case_expr = case_expr.when(value < bound, label)
    return case_expr.otherwise(labels[-1])
