from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from crosswind.jobs.maintenance import import_history, load_live_table
from crosswind.parallel import run_concurrently
from tests.builders import NOON, traffic_row, make_traffic_df
from tests.compare import collect_sorted_rows, list_data_files
from tests.sessions import settings

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record the per-task concurrent file writer limit after each write. At 0, Spark sorts all rows in a task."""
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writer_limits


def test_partitioned_writes_use_concurrent_file_writers(spark, warehouse, open_files):
    timestamps = [
        NOON + timedelta(days=day, seconds=second)
        for second in range(2)
        for day in range(40)
    ]
    readings_df = make_traffic_df(spark, map(traffic_row, timestamps)).coalesce(1)

    run_concurrently(
        spark,
        [
            partial(load, readings_df, "traffic", warehouse)
            for load in (import_history, load_live_table)
        ],
    )

    assert len(open_files) == 2 and min(open_files) > 1
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    for dataset in (warehouse.lake("traffic"), warehouse.live("traffic").folder):
        assert collect_sorted_rows(dataset.read(), "execution_time") == [
            (ts,) for ts in sorted(timestamps)
        ]
        assert len(list_data_files(dataset.path)) == 40


def test_write_respects_configured_file_writer_limit(spark, warehouse, open_files):
    with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        import_history(make_traffic_df(spark, [traffic_row()]), "traffic", warehouse)
        assert open_files == [0] and spark.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"


def test_failed_write_restores_session_config(spark, warehouse):
    invalid_df = make_traffic_df(spark, [traffic_row()]).withColumn(
        "stop_sign", col("street").cast("int")
    )
    with pytest.raises(PySparkException):
        import_history(invalid_df, "traffic", warehouse)
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
