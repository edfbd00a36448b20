import shutil
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit

from crosswind.jobs.maintenance import import_history, load_live_table, merge_messages
from crosswind.operators.readings import to_live_rows
from crosswind.schemas import LIVE_TRAFFIC, TableLayout
from crosswind.sources import keyed, partitioned
from crosswind.sources.lake import ARCHIVED, to_lake_rows, read_days
from crosswind.sources.scratch import materialize, shared_root
from crosswind.sources.topics import KafkaTopic, from_kafka_records
from tests.builders import NOON, make_messages_df, payload, traffic_row, make_traffic_df
from tests.compare import (
    collect_sorted_rows,
    get_operators_before_shuffle,
    list_data_files,
)

NEXT_NOON = NOON + timedelta(days=1)


def live(spark, *rows):
    return to_live_rows(make_traffic_df(spark, rows), "traffic")


def test_missing_table_reads_as_empty_with_expected_schema(warehouse):
    df = warehouse.live("traffic").read()
    assert df.dtypes == list(LIVE_TRAFFIC.columns.items())
    assert df.isEmpty()


def test_upsert_keeps_entire_highest_seq_row_regardless_of_write_order(
    spark, warehouse
):
    table = warehouse.live("traffic")
    for row in [
        traffic_row(seq=9, car=None),
        traffic_row(seq=5, car=5),
        traffic_row(seq=9, car=None),
    ]:
        table.upsert(live(spark, row))
        assert collect_sorted_rows(table.read(), "street", "car") == [("a", None)]


def test_later_generation_takes_precedence_over_seq(spark, warehouse):
    table = warehouse.live("traffic")
    table.upsert(live(spark, traffic_row(seq=9, car=1), traffic_row(street="b")))
    for _ in range(2):
        table.upsert(
            live(spark, traffic_row(seq=1, car=2), traffic_row(street="c")),
            generation=1,
        )
    outcomes = collect_sorted_rows(table.read_outcomes(1), "street", "car", "outcome")
    assert outcomes == [("a", 2, "replaced"), ("b", 0, "kept"), ("c", 0, "inserted")]


def test_read_outcomes_does_not_sort_before_shuffle(spark, warehouse):
    table = warehouse.live("traffic")
    before_noon = NOON - timedelta(seconds=1)
    table.upsert(live(spark, traffic_row(before_noon, car=1), traffic_row(car=2)))
    table.upsert(live(spark, traffic_row(car=3), traffic_row(car=None)), generation=1)
    outcomes_df = table.read_outcomes(1)
    assert get_operators_before_shuffle(outcomes_df) == {"Scan", "Project"}
    assert collect_sorted_rows(outcomes_df, "execution_time", "car", "outcome") == [
        (before_noon, 1, "kept"),
        (NOON, None, "replaced"),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_versioning(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_SMALL_FILES", 2)
    table = warehouse.live("traffic")
    table.upsert(live(spark, traffic_row(NEXT_NOON)))
    unaffected_files = list_data_files(table.folder.path)
    for seq in (3, 7, 5):
        table.upsert(live(spark, traffic_row(seq=seq, car=seq)))

    table.compact()

    assert len(list_data_files(table.folder.path) - unaffected_files) == 1
    assert unaffected_files <= list_data_files(table.folder.path)
    table.upsert(live(spark, traffic_row(seq=6, car=6)))
    assert collect_sorted_rows(table.read(), "execution_time", "car") == [
        (NOON, 7),
        (NEXT_NOON, 0),
    ]


def test_compaction_removes_superseded_rows_from_large_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitioned, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(partitioned, "MAX_WRITES", 2)
    table = warehouse.table(
        TableLayout("newest", {"street": "string", "car": "int"}, key=("street",))
    )
    for generation, expected_versions in [(1, 1), (2, 2), (3, 1)]:
        table.upsert(make_traffic_df(spark, [traffic_row(car=generation)]), generation)
        table.compact()
        assert table.versions().count() == expected_versions
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_date_filter_prunes_partitions(spark, warehouse):
    readings_df = make_traffic_df(spark, [traffic_row(NOON), traffic_row(NEXT_NOON)])
    import_history(readings_df, "traffic", warehouse)
    load_live_table(readings_df, "traffic", warehouse)
    for pattern in (
        "lake/traffic/year=2025/month=1/day=6/*.parquet",
        "tables/live_traffic/*=2025-01-06/*.parquet",
    ):
        (file,) = Path(warehouse.root).glob(pattern)
        file.write_text("made-up damage, which would fail any reader of this file")

    assert collect_sorted_rows(
        read_days(warehouse.lake("traffic"), [date(2025, 1, 7)]), "execution_time"
    ) == [(NEXT_NOON,)]
    assert collect_sorted_rows(
        warehouse.live("traffic").read(since=date(2025, 1, 7)), "execution_time"
    ) == [(NEXT_NOON,)]


def test_append_does_not_commit_orphaned_temporary_files(spark, warehouse):
    lake = warehouse.lake("traffic")
    lake.append(
        to_lake_rows(make_traffic_df(spark, [traffic_row()]), "traffic", ARCHIVED)
    )
    (file,) = list_data_files(lake.path)
    orphaned_dir = Path(
        lake.path,
        "_temporary/0/task_202501060000_0001_m_000000/year=2025/month=1/day=6",
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(file, orphaned_dir / "part-killed.parquet")

    lake.append(
        to_lake_rows(
            make_traffic_df(spark, [traffic_row(street="b")]), "traffic", ARCHIVED
        )
    )

    assert collect_sorted_rows(lake.read(), "street") == [("a",), ("b",)]


def test_connector_upsert_deduplicates_by_key_and_conforms_to_schema(spark, tmp_path):
    table = keyed.ConnectorTable(
        spark, LIVE_TRAFFIC, "orc", {"path": str(tmp_path / "table")}
    )
    table.upsert(
        live(
            spark, traffic_row(car=1), traffic_row(car=2), traffic_row(NEXT_NOON, car=3)
        )
    )
    assert spark.read.orc(str(tmp_path / "table")).dtypes == list(
        LIVE_TRAFFIC.columns.items()
    )
    assert collect_sorted_rows(table.read(), "car") == [(2,), (3,)]
    assert collect_sorted_rows(table.read(since=date(2025, 1, 7)), "car") == [(3,)]


def test_write_times_follow_version_order_for_out_of_order_upserts(spark, tmp_path):
    table = keyed.ConnectorTable(
        spark, LIVE_TRAFFIC, "orc", {"path": str(tmp_path / "table")}, "writetime"
    )
    kafka_schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_seq = (
        from_kafka_records(spark.createDataFrame([(0, 0, NOON, None)], kafka_schema))
        .first()
        .seq
    )
    ordered_versions = [(keyed.FROM_HISTORY, 9), (keyed.FROM_ARCHIVE, 8)]
    ordered_versions += [
        (keyed.FROM_TOPIC, kafka_seq),
        (keyed.FROM_TOPIC, kafka_seq + 1),
    ]
    for car, (generation, seq) in reversed(list(enumerate(ordered_versions))):
        table.upsert(
            live(spark, traffic_row(car=car)).withColumn("seq", lit(seq)), generation
        )

    written_rows = collect_sorted_rows(
        spark.read.orc(str(tmp_path / "table")), "write_time", "car"
    )

    assert [car for _, car in written_rows] == [0, 1, 2, 3]
    assert len({write_time for write_time, _ in written_rows}) == 4


def test_folder_topic_assigns_increasing_seq_and_skips_duplicate_batches(
    spark, warehouse
):
    topic = warehouse.folder_topic("traffic")
    for text, idempotency_key in [
        ("first", None),
        ("second", "once"),
        ("second", "once"),
        ("third", None),
    ]:
        topic.publish(
            spark.range(0, 2, 1, 2).select(lit(text).alias("payload")), idempotency_key
        )
    messages = collect_sorted_rows(topic.read(), "seq", "payload")
    assert [text for _, text in messages] == [
        "first",
        "first",
        "second",
        "second",
        "third",
        "third",
    ]
    assert len({seq for seq, _ in messages}) == 6


def test_kafka_records_get_unique_seq_in_partition_order(spark):
    records_df = spark.createDataFrame(
        [(0, 5, NOON, "é".encode()), (1, 5, NOON, None), (0, 6, NOON, b"later")],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages = collect_sorted_rows(from_kafka_records(records_df), "seq", "payload")
    assert [text for _, text in messages] == ["é", None, "later"]
    assert len({seq for seq, _ in messages}) == 3


def test_kafka_timestamp_takes_precedence_over_offset_across_partitions(
    spark, warehouse
):
    old_payload, new_payload = (
        payload(traffic_row(car=car_count)).encode() for car_count in (1, 2)
    )
    records_df = spark.createDataFrame(
        [
            (0, 10**12, NOON, old_payload),
            (1, 3, NOON + timedelta(milliseconds=1), new_payload),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    merge_messages(from_kafka_records(records_df), "traffic", warehouse)
    assert collect_sorted_rows(warehouse.live("traffic").read(), "car") == [(2,)]


def test_kafka_topic_publishes_payloads_without_key(spark):
    mock_df = MagicMock()
    KafkaTopic(
        MagicMock(), "broker.example:9092", "traffic_data", {"kafka.acks": "all"}
    ).publish(mock_df)
    assert [str(column) for column in mock_df.select.call_args.args] == [
        str(col("payload").alias("value"))
    ]
    mock_format = mock_df.select.return_value.write.format
    mock_format.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "traffic_data",
        "kafka.acks": "all",
    }
    mock_format.return_value.options.assert_called_once_with(**expected_options)
    mock_format.return_value.options.return_value.save.assert_called_once_with()


def test_publish_continues_from_max_explicit_seq_without_reading_old_batches(
    spark, warehouse
):
    topic = warehouse.folder_topic("traffic")
    topic.publish(make_messages_df(spark, ["high"], first_seq=50))
    (oldest_file,) = list_data_files(topic.path)
    for first_seq in (7, 3):
        topic.publish(make_messages_df(spark, ["low"], first_seq))
    original_bytes = oldest_file.read_bytes()
    oldest_file.write_text("made-up damage, which would fail any reader of this file")
    topic.publish(make_messages_df(spark, ["next"]).drop("seq"))
    oldest_file.write_bytes(original_bytes)
    assert collect_sorted_rows(topic.read(), "seq") == [(3,), (7,), (50,), (51,)]


def test_kafka_topic_reads_from_earliest_offset_unless_overridden(spark):
    mock_spark = MagicMock()
    KafkaTopic(mock_spark, "broker.example:9092", "traffic_data").stream()
    KafkaTopic(
        mock_spark, "broker.example:9092", "traffic_data", {"startingOffsets": "{}"}
    ).read()
    base_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "traffic_data",
    }
    mock_spark.readStream.format("kafka").options.assert_called_once_with(
        **base_options, startingOffsets="earliest"
    )
    mock_spark.read.format("kafka").options.assert_called_once_with(
        **base_options, startingOffsets="{}"
    )


def test_registered_views_are_queryable_with_sql(spark, warehouse):
    import_history(make_traffic_df(spark, [traffic_row(car=4)]), "traffic", warehouse)
    warehouse.register_views()
    assert collect_sorted_rows(
        spark.sql("SELECT car, part_of_day FROM traffic_lake")
    ) == [(4, "afternoon")]
    assert spark.table("weather_rollup").isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
