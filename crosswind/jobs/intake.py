"""The first step of every message ingestion job: decode messages once and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from crosswind.operators.messages import (
    filter_accepted,
    decode_messages,
    filter_rejected,
)
from crosswind.sources.scratch import cached


@contextmanager
def screened(
    messages: DataFrame,
    feed: str,
    store_rejects: Callable[[DataFrame], None],
    wanted: Column | None = None,
) -> Iterator[DataFrame]:
    """Store the rejected messages and yield the accepted ones, optionally filtered by the ``wanted`` predicate.

    The decoded rows are cached until the context exits. Payloads are retained only for rejected messages.
    """
    is_rejected = col("reject_reason").isNotNull()
    decoded = decode_messages(messages, feed).withColumn(
        "payload", when(is_rejected, col("payload"))
    )
    with cached(
        decoded if wanted is None else decoded.filter(is_rejected | wanted)
    ) as df:
        store_rejects(filter_rejected(df))
        yield filter_accepted(df)
