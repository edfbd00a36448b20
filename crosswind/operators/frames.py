"""Transformations for camera frames, the files named ``screenshot_<street>.png`` in the capture directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    last,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from crosswind.functions.clock import HOUR, slot_number, whole_seconds
from crosswind.sources.scratch import materialize
from crosswind.vision.png import SIGNATURE

_FRAME_NAME_PATTERN = r"(?:\A|/)screenshot_([^/]+)\.png\z"
_BLOCK_SECONDS = (1, HOUR)

# 1-based byte positions of the width and height in the PNG header. Both are big-endian 32-bit integers.
_WIDTH_POS = 17
_HEIGHT_POS = 21
_SIZE_END_POS = 24


def select_captures(files: DataFrame) -> DataFrame:
    """Keep files matching the frame name pattern, adding ``street`` from the name and ``execution_time`` from mtime."""
    with_keys = files.withColumns(
        {
            "street": regexp_extract("file_path", _FRAME_NAME_PATTERN, 1),
            "execution_time": whole_seconds("modified_at"),
        }
    )
    return with_keys.filter(col("street") != "")


def select_frames(files: DataFrame) -> DataFrame:
    """Return the non-empty capture files."""
    return select_captures(files).filter(length("file_bytes") > 0)


def describe_frames(frames: DataFrame) -> DataFrame:
    """Return each frame's size in bytes and its dimensions from the PNG header, if any, without decoding the image."""
    byte_count = length("file_bytes")
    has_header = (substring("file_bytes", 1, len(SIGNATURE)) == lit(SIGNATURE)) & (
        byte_count >= _SIZE_END_POS
    )

    def read_header_int(position: int) -> Column:
        return when(
            has_header,
            conv(F.hex(substring("file_bytes", position, 4)), 16, 10).try_cast("int"),
        )

    return frames.select(
        "file_path",
        "street",
        "execution_time",
        byte_count.cast("bigint").alias("byte_count"),
        read_header_int(_WIDTH_POS).alias("width"),
        read_header_int(_HEIGHT_POS).alias("height"),
    )


def with_image_hash(frames: DataFrame) -> DataFrame:
    """Add ``picture``, the file's SHA-256 hash, so that frames can be compared without shuffling image data."""
    return frames.withColumn("picture", unhex(sha2("file_bytes", 256)))


def with_stale_flag(
    hashed_frames: DataFrame, block_seconds: Sequence[int] = _BLOCK_SECONDS
) -> DataFrame:
    """Add ``stale``: whether a frame's ``picture`` hash matches that of the street's previous frame."""
    with_previous = _with_earlier(
        hashed_frames.withColumn("value", col("picture")), block_seconds
    )
    return with_previous.withColumn(
        "stale", col("picture").eqNullSafe(col("earlier"))
    ).drop("value", "earlier")


def mark_stale(
    frames: DataFrame, block_seconds: Sequence[int] = _BLOCK_SECONDS
) -> DataFrame:
    """Flag consecutive duplicate frames per street and add ``fresh_path``, the path of the first frame in each run."""
    hashed_frames = (
        with_image_hash(frames)
        .select("file_path", "street", "modified_at", "picture")
        .dropna()
    )
    flagged = materialize(
        with_stale_flag(materialize(hashed_frames), block_seconds).drop("picture")
    )
    with_previous = _with_earlier(
        flagged.withColumn("value", when(~col("stale"), col("file_path"))),
        block_seconds,
    )
    return with_previous.select(
        "file_path", "street", "stale", coalesce("value", "earlier").alias("fresh_path")
    )


def _with_earlier(rows: DataFrame, block_seconds: Sequence[int]) -> DataFrame:
    """Add ``earlier``: the last non-null ``value`` among the street's preceding rows.

    The window is partitioned by street and time block, using the first size in ``block_seconds``. The value carried
    into each block is computed recursively from one summary row per block, using the next size. The only window that
    spans a whole street therefore sorts just one row per largest block.
    """
    order_cols = ["modified_at", "file_path"]
    block_cols = [slot_number(seconds, "modified_at") for seconds in block_seconds[:1]]
    window = (
        Window.partitionBy("street", *block_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = rows.withColumn(
        "earlier", last("value", ignorenulls=True).over(window)
    )
    if not block_cols:
        return within_block

    last_value = F.max(when(col("value").isNotNull(), struct(*order_cols, "value")))[
        "value"
    ].alias("value")
    summaries = rows.groupBy("street", *block_cols).agg(
        *[F.min(column).alias(column) for column in order_cols], last_value
    )
    across_blocks = _with_earlier(
        summaries.select("street", *order_cols, "value"), block_seconds[1:]
    )
    carryover = across_blocks.select(
        "street", block_cols[0].alias("block"), col("earlier").alias("carried")
    )
    joined = within_block.withColumn("block", block_cols[0]).join(
        carryover, ["street", "block"]
    )
    return joined.withColumn("earlier", coalesce("earlier", "carried")).drop(
        "block", "carried"
    )
