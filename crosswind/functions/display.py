"""Formatting for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bround,
    concat_ws,
    date_format,
    initcap,
    split,
    transform,
)

from crosswind.functions.columns import as_column

# Zero-width match before a letter that follows a character other than a letter or combining mark.
_WORD_START = r"(?<=[^\p{L}\p{M}])(?=\p{L})"


def title_case(text: Column | str) -> Column:
    """Convert text to title case. Unlike ``initcap``, this also treats punctuation as a word boundary."""
    return array_join(
        transform(split(text, _WORD_START), lambda word: initcap(word)), ""
    )


def round_stored_float(value: Column | str, scale: int) -> Column:
    """Cast a value to the 32-bit precision of a serving column, then round half to even."""
    return bround(as_column(value).cast("float").cast("double"), scale)


def period_label(part: Column | str, date: Column | str) -> Column:
    """Format a chart label such as ``evening 31-12-2024``."""
    return concat_ws(" ", part, date_format(date, "dd-MM-yyyy"))
