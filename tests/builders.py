"""Builders for small test input tables. All streets, readings and malformed messages in the tests are synthetic."""

import json
import struct
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa

from crosswind.feeds import get_feed
from crosswind.schemas import BOXES, OBJECTS, to_ddl
from crosswind.sources.tables import TABLES
from crosswind.vision.png import SIGNATURE

NOON = datetime(2025, 1, 6, 12)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    BOXES: pa.list_(
        pa.struct([("class_id", pa.int32()), ("confidence", pa.float64())])
    ),
}


def make_arrow_table(columns, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(spark, columns, rows):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def table(spark, name, rows):
    return make_df(spark, TABLES[name], rows)


def traffic_row(time=NOON, street="a", **counts):
    return {
        "street": street,
        **dict.fromkeys(OBJECTS, 0),
        "execution_time": time,
        **counts,
    }


def make_weather_row(time=NOON, street="a", **overrides):
    return {
        "street": street,
        "temperature": 300.0,
        "humidity": 50.0,
        "execution_time": time,
        **overrides,
    }


def numbered(rows):
    """Assign each row a ``seq`` in list order, preserving any existing value."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows)]


def make_traffic_df(spark, rows):
    return table(spark, "traffic_readings", numbered(rows))


def make_weather_df(spark, rows):
    return table(spark, "weather_readings", numbered(rows))


def payload(reading, feed="traffic"):
    return json.dumps(
        {get_feed(feed).wire_name(name): value for name, value in reading.items()},
        default=str,
    )


def make_messages_df(spark, payloads, first_seq=0):
    rows = [
        {"seq": seq, "received_at": NOON, "payload": text}
        for seq, text in enumerate(payloads, first_seq)
    ]
    return table(spark, "traffic_messages", rows)


def png(pixels, row_filter=0, colour_type=0, interlaced=0):
    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    pixels = np.asarray(pixels, np.uint8)
    header = struct.pack(
        ">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, colour_type, 0, 0, interlaced
    )
    data = zlib.compress(
        b"".join(bytes([row_filter]) + row.tobytes() for row in pixels)
    )
    body = encode_chunk(b"IDAT", data[:5]) + encode_chunk(b"IDAT", data[5:])
    return SIGNATURE + encode_chunk(b"IHDR", header) + body + encode_chunk(b"IEND", b"")


def picture(*boxes):
    """Build a PNG frame with one bright patch per (class id, confidence in eighths) pair."""
    pixels = np.full((4, 3 * len(boxes) + 1), 20)
    for i, (class_id, confidence_eighths) in enumerate(boxes):
        pixels[:2, 3 * i : 3 * i + 2] = 128 + 8 * class_id + confidence_eighths - 1
    return png(pixels)
