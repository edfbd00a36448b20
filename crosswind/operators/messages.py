"""Encode and decode the JSON messages on the traffic and weather topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from crosswind.feeds import get_feed
from crosswind.functions.parsing import json_string, parse_json_object, parse_wire_time
from crosswind.schemas import to_ddl

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}


def encode_messages(readings: DataFrame, feed: str) -> DataFrame:
    """Replace each reading's columns with a JSON ``payload`` that uses the wire field names."""
    spec = get_feed(feed)
    record = struct(
        *[col(column).alias(spec.wire_name(column)) for column in spec.reading]
    )
    return readings.withColumn("payload", to_json(record, _JSON_OPTIONS)).drop(
        *spec.reading
    )


def decode_messages(
    messages: DataFrame, feed: str, measure_type: str = "float"
) -> DataFrame:
    """Add the feed's typed columns and a ``reject_reason`` to every message; no row is dropped.

    Missing fields, mistyped numbers, invalid timestamps and non-string streets become null. The reject reason is
    ``unreadable`` if the payload is not a well-formed JSON object, ``no_street`` or ``no_time`` if that key column is
    null, and null otherwise. Weather measures are parsed as ``measure_type``.
    """
    spec = get_feed(feed)
    wire_types = {"float": measure_type, "timestamp_ntz": "string"}
    fields = {
        spec.wire_name(column): wire_types.get(dtype, dtype)
        for column, dtype in spec.reading.items()
    }
    # Parse as variant: a string type would coerce any other JSON value to text and accept it as a street name.
    fields["street"] = "variant"
    parsed = messages.select(
        "*", parse_json_object("payload", to_ddl(fields)).alias("_record")
    )

    record = col("_record")
    columns = {column: record[spec.wire_name(column)] for column in spec.reading}
    columns["street"] = json_string(columns["street"])
    columns["execution_time"] = parse_wire_time(columns["execution_time"])
    reject_reason = (
        when(record.isNull(), "unreadable")
        .when(col("street").isNull(), "no_street")
        .when(col("execution_time").isNull(), "no_time")
    )
    return (
        parsed.withColumns(columns)
        .withColumn("reject_reason", reject_reason)
        .drop("_record")
    )


def decode_published_readings(messages: DataFrame, feed: str) -> DataFrame:
    """Decode every message as published, including invalid ones, with measures at double precision."""
    return decode_messages(messages, feed, measure_type="double").select(
        *get_feed(feed).reading
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that are valid readings."""
    return decoded.filter(col("reject_reason").isNull()).drop(
        "payload", "reject_reason"
    )


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that have a ``reject_reason``."""
    return decoded.filter(col("reject_reason").isNotNull())


def accepted_readings(messages: DataFrame, feed: str) -> DataFrame:
    """Decode messages and keep the valid ones."""
    return filter_accepted(decode_messages(messages, feed))
