"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It does not handle the
most common case: joining rows back to an aggregate over the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from crosswind.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 1_000_000
MAX_SPREAD_KEYS = 10_000


def spread_join(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``rows`` to ``facts``, salting skewed keys. The result is identical to a plain ``inner`` or ``left`` join.

    A skewed key's rows are hashed into salt buckets of about ``rows_per_lane``, and its facts are replicated to each.
    Only the largest ``MAX_SPREAD_KEYS`` keys are collected and broadcast; the rest are too small to cause skew and are
    joined unsalted. If a table with each key's ``size`` already exists, pass it as ``sizes`` to skip counting the rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"facts are copied, so they cannot take part in a {how} join")
    on = list(on)
    if sizes is None:
        sizes = rows.groupBy(on).agg(count("*").alias("size"))
    skewed_keys = (
        sizes.filter(col("size") > rows_per_lane)
        .orderBy(desc("size"))
        .limit(MAX_SPREAD_KEYS)
    )
    skewed_keys = skewed_keys.select(
        xxhash64(*on).alias("_key"), ceil(col("size") / rows_per_lane).alias("_lanes")
    )
    bucket_counts = dict(skewed_keys.collect())
    if not bucket_counts:
        return rows.join(facts, on, how)
    bucket_lookup = broadcast(
        rows.sparkSession.createDataFrame(
            list(bucket_counts.items()), skewed_keys.schema
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        key_hash = xxhash64(
            *(col(key_col).cast(sizes.schema[key_col].dataType) for key_col in on)
        )
        return df.join(bucket_lookup, key_hash == col("_key"), "left").fillna(
            {"_lanes": 1}
        )

    # The salt is deterministic across task retries. Hashing the partition ID distributes even exact duplicate rows.
    salt = pmod(xxhash64(*rows.columns, spark_partition_id()), col("_lanes"))
    salted_rows = with_bucket_count(rows).select(
        *rows.columns, when(col("_lanes") > 1, salt).otherwise(0).alias("_lane")
    )
    all_salts = explode(sequence(lit(0), col("_lanes") - 1)).alias("_lane")
    replicated_facts = materialize(
        with_bucket_count(facts).select(*facts.columns, all_salts)
    )
    return salted_rows.join(replicated_facts, [*on, "_lane"], how).drop("_lane")
