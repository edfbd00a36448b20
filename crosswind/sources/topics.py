"""Topics: logs of unkeyed messages with a sequence number (``seq``), a ``received_at`` time and a ``payload``."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    raise_error,
    unix_millis,
    when,
)

from crosswind.schemas import MESSAGE, conform_to_schema, to_ddl
from crosswind.sources import files
from crosswind.sources.tables import stream_parquet

# A Kafka message's 64-bit seq packs milliseconds relative to 2040-01-01, the offset's low bits and the partition.
_KAFKA_EPOCH_MILLIS = 2_208_988_800_000
_KAFKA_OFFSETS = 2**13
_KAFKA_PARTITIONS = 2**10


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream the topic, starting from the earliest message."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append each row's ``payload``. ``label`` is an idempotency key, for topics that support one."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Supports one publisher at a time."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(MESSAGE))
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGE, self.files_per_batch)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Atomically write the messages as a new ``delivery`` partition.

        Existing ``seq`` and ``received_at`` columns are preserved. If missing, ``seq`` continues from the topic's last
        message and ``received_at`` is the current time. The partition value starts with the next available ``seq``.
        """
        delivery_id = (
            uuid.uuid5(uuid.NAMESPACE_OID, label) if label else uuid.uuid4()
        ).hex
        if files.last_glob_match(self.spark, f"{self.path}/delivery=*_{delivery_id}"):
            return
        next_seq = self._next_seq()
        if "seq" not in messages.columns:
            messages = messages.withColumn(
                "seq", monotonically_increasing_id() + next_seq
            )
        if "received_at" not in messages.columns:
            messages = messages.withColumn("received_at", localtimestamp())
        delivery_df = conform_to_schema(messages, MESSAGE).withColumn(
            "delivery", lit(f"{next_seq:019}_{delivery_id}")
        )
        # Dynamic overwrite stages the partition and then moves it into place, leaving other partitions untouched.
        writer = delivery_df.write.partitionBy("delivery").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def _next_seq(self) -> int:
        """Return the next available ``seq``, reading only the latest delivery if there is one."""
        if latest_partition := files.last_glob_match(
            self.spark, f"{self.path}/delivery=*_*"
        ):
            prefix = latest_partition.partition("_")[0]
            min_seq = int(prefix.removeprefix("delivery="))
            source = FolderTopic(self.spark, f"{self.path}/{prefix}_*")
        elif files.count_files(self.spark, self.path):
            min_seq, source = 0, self
        else:
            return 0
        return source.read().agg(greatest(F.max("seq") + 1, lit(min_seq))).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector and passes ``options`` to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self._subscription()).load()
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        sink_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select(col("payload").alias("value")).write.format("kafka").options(
            **sink_options
        ).save()

    def _subscription(self) -> dict[str, str]:
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**source_options, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with ``seq`` ordered by timestamp and then by offset within a millisecond.

    Ordering by offset alone would let an old message in a large partition supersede a new one in a small partition.
    ``seq`` is unique for up to 1024 partitions and 8192 messages per partition per millisecond.
    """
    relative_millis = unix_millis("timestamp") - _KAFKA_EPOCH_MILLIS
    partition_limit_error = raise_error(
        lit(f"a topic can have at most {_KAFKA_PARTITIONS} partitions")
    )
    partition = when(col("partition") < _KAFKA_PARTITIONS, col("partition")).otherwise(
        partition_limit_error
    )
    seq_in_partition = relative_millis * _KAFKA_OFFSETS + col("offset") % _KAFKA_OFFSETS
    return records.select(
        (seq_in_partition * _KAFKA_PARTITIONS + partition).alias("seq"),
        col("timestamp").cast("timestamp_ntz").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
