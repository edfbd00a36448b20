"""Readers for the input tables (``<name>.parquet`` in a single data directory) and the capture folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswind import schemas
from crosswind.functions.clock import timestamp_ntz_literal
from crosswind.sources import files

TABLES: dict[str, schemas.Columns] = {
    "sites": schemas.SITE,
    "camera_frames": schemas.CAPTURED_FILE,
    "frame_detections": schemas.FRAME_DETECTION,
    "weather_responses": schemas.WEATHER_RESPONSE,
    "traffic_messages": schemas.MESSAGE,
    "weather_messages": schemas.MESSAGE,
    "traffic_readings": {"seq": "bigint", **schemas.TRAFFIC_READING},
    "weather_readings": {"seq": "bigint", **schemas.WEATHER_READING},
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, the file source ignores files more than a week older than the latest file.
_UNLIMITED_FILE_AGE = "1000000d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: schemas.Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file, regardless of file age."""
    reader = spark.readStream.schema(schemas.to_ddl(columns)).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_capture_folder(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Recursively read images into the ``camera_frames`` schema, without opening files modified before ``since``.

    Modification times are converted to local time in the session time zone, which should match the cameras' time zone.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.png"
    )
    images = reader.load(path, schema=_BINARY_FILE_SCHEMA)
    if since:
        images = images.filter(
            col("modificationTime") >= timestamp_ntz_literal(since).cast("timestamp")
        )
    return images.select(
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )
