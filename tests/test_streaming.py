"""Test that streaming results are independent of batching, input order, replays and compaction."""

import os
import random
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import dayofmonth
from pyspark.sql.streaming import DataStreamWriter

from crosswind.cli import STREAMS
from crosswind.functions.clock import DAY
from crosswind.jobs.captures import CAPTURES, CapturePublisher
from crosswind.jobs.maintenance import compact_table, load_live_table, merge_messages
from crosswind.operators.messages import accepted_readings, filter_rejected
from crosswind.plans.definitions import load_sql_definition
from crosswind.schemas import FRAME_DETECTION, TRAFFIC_READING
from crosswind.sources import partitioned
from crosswind.sources.tables import read_table, stream_parquet
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming import (
    aggregates,
    live,
    producers,
    runner,
    spans,
    totals,
    windows,
)
from crosswind.vision.detectors import PatchDetector
from tests.builders import (
    NOON,
    make_messages_df,
    payload,
    picture,
    traffic_row,
    make_traffic_df,
    make_weather_row,
)
from tests.compare import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    list_data_files,
)


def make_table_reader(layout):
    return lambda warehouse: warehouse.table(layout).read()


# Stream name -> (reference SQL query name, function that reads the stream's output).
STREAM_OUTPUTS = {
    "live-traffic": (
        "traffic_stream",
        lambda warehouse: warehouse.live("traffic").read(),
    ),
    "live-weather": (
        "weather_stream",
        lambda warehouse: warehouse.live("weather").read(),
    ),
    "traffic-lake": (
        "stream_lake_ingest",
        lambda warehouse: warehouse.lake("traffic")
        .read()
        .select(*TRAFFIC_READING, "year", "month", "day"),
    ),
    "traffic-windows": ("stream_traffic_windows", aggregates.read_traffic_windows),
    "current-weather": (
        "stream_current_weather",
        make_table_reader(aggregates.CURRENT_WEATHER),
    ),
    "weather-rollup": ("stream_weather_rollup", aggregates.read_weather_rollup),
    "street-hours": ("stream_feed_join", aggregates.read_street_hours),
    "vehicle-totals": (
        "stream_vehicle_totals",
        make_table_reader(totals.VEHICLE_TOTALS),
    ),
    "congestion-alerts": ("stream_congestion_alerts", spans.read_alerts),
    "silence-watch": ("stream_silent_streets", spans.read_silences),
}
NUM_SPLITS = 3


def write_input_split(data_dir, table_name, split_index, output_dir):
    """Write one split of a table's deterministically shuffled rows to a directory."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
    pq.write_table(
        rows.take(shuffled_indices[split_index::NUM_SPLITS]),
        f"{output_dir}/{split_index}.parquet",
    )


def run_and_crash(start_stream, monkeypatch):
    """Run a stream and make it fail after writing its first micro-batch but before committing it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, write_and_crash)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
        runner.run_together(start_stream)


@pytest.mark.parametrize("stream", STREAM_OUTPUTS)
def test_result_is_independent_of_batches_order_replays_and_compaction(
    awkward_dir, warehouse, monkeypatch, stream
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    monkeypatch.setattr(partitioned, "MAX_SMALL_FILES", 1)
    monkeypatch.setattr(windows, "SHIFT_SECONDS", 3)
    start_stream, feeds = STREAMS[stream]
    topics = [warehouse.folder_topic(feed) for feed in feeds]

    for split_index in range(NUM_SPLITS):
        for feed, topic in zip(feeds, topics):
            write_input_split(awkward_dir, f"{feed}_messages", split_index, topic.path)
        if split_index:
            run_and_crash(
                partial(start_stream, *topics, warehouse=warehouse), monkeypatch
            )
        runner.run_together(partial(start_stream, *topics, warehouse=warehouse))

    query_name, read_output = STREAM_OUTPUTS[stream]
    assert_same_table(
        read_output(warehouse), run_sql(load_sql_definition(query_name), awkward_dir)
    )


@pytest.mark.parametrize("stream", ["congestion-alerts", "silence-watch"])
def test_spans_continue_across_midnight_batch_boundaries(
    spark, awkward_dir, warehouse, stream
):
    messages_df = read_table(spark, awkward_dir, "traffic_messages").withColumn(
        "day", dayofmonth("received_at")
    )
    topic = warehouse.folder_topic("traffic")
    for day_filter in ("day <= 5", "day = 6", "day = 7", "day > 7"):
        topic.publish(messages_df.filter(day_filter))
        runner.run_together(partial(STREAMS[stream][0], topic, warehouse))

    query_name, read_output = STREAM_OUTPUTS[stream]
    assert_same_table(
        read_output(warehouse), run_sql(load_sql_definition(query_name), awkward_dir)
    )


def test_publishes_detections_once_and_quarantines_null_keys(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch
):
    input_dir = tmp_path / "detections"
    input_dir.mkdir()
    for split_index in range(NUM_SPLITS):
        write_input_split(awkward_dir, "frame_detections", split_index, input_dir)
    topic = warehouse.folder_topic("traffic")
    detections_df = stream_parquet(
        spark, str(input_dir), FRAME_DETECTION, files_per_batch=1
    )

    run_and_crash(
        partial(producers.start_detection_publisher, detections_df, topic, warehouse),
        monkeypatch,
    )
    runner.run_together(
        partial(producers.start_detection_publisher, detections_df, topic, warehouse)
    )
    live.run_streams({"traffic": topic}, warehouse)

    frames_df = spark.read.parquet(str(input_dir))
    assert topic.read().count() == frames_df.count()
    expected = run_sql(load_sql_definition("stream_detections_to_live"), awkward_dir)
    assert_same_table(warehouse.live("traffic").read(), expected)
    null_key_df = frames_df.filter("street IS NULL OR captured_at IS NULL")
    assert collect_sorted_rows(
        warehouse.rejects("live_traffic").read(), "seq"
    ) == collect_sorted_rows(null_key_df, "frame_id")


def test_publisher_with_new_checkpoint_is_not_treated_as_replay(
    spark, awkward_dir, warehouse
):
    topic = warehouse.folder_topic("traffic")
    detections_df = stream_parquet(
        spark, f"{awkward_dir}/frame_detections.parquet", FRAME_DETECTION
    )
    for _ in range(2):
        runner.run_together(
            partial(
                producers.start_detection_publisher,
                detections_df,
                topic,
                Warehouse.temporary(spark),
            )
        )
    assert set(collect_sorted_rows(topic.read().groupBy("seq").count(), "count")) == {
        (2,)
    }


def publish_readings(spark, topic, readings, first_seq=0, feed="traffic"):
    topic.publish(
        make_messages_df(
            spark, [payload(reading, feed) for reading in readings], first_seq
        )
    )


def test_folder_watcher_publishes_each_capture_once_across_overwrites_and_restarts(
    warehouse, tmp_path, monkeypatch
):
    topic = warehouse.folder_topic("traffic")
    frames_dir = tmp_path / "frames"
    frames_dir.mkdir()
    start_watcher = partial(
        producers.start_folder_watcher,
        str(frames_dir),
        CapturePublisher(topic, warehouse, PatchDetector),
    )

    def write_capture(street, car_count, days_ago):
        file = frames_dir / f"screenshot_{street}.png"
        file.write_bytes(picture(*[(2, 8)] * car_count) if car_count else b"<html>")
        os.utime(file, (0, NOON.timestamp() - days_ago * DAY))

    write_capture("a", 1, days_ago=1)
    write_capture("broken", 0, days_ago=1)
    run_and_crash(start_watcher, monkeypatch)
    write_capture("a", 2, days_ago=0)
    runner.run_together(start_watcher)
    write_capture("b", 3, days_ago=9)
    for _ in range(2):
        runner.run_together(start_watcher)

    assert collect_sorted_rows(
        accepted_readings(topic.read(), "traffic"), "street", "car"
    ) == [("a", 1), ("a", 2), ("b", 3)]
    assert collect_sorted_rows(
        filter_rejected(warehouse.table(CAPTURES).read()), "street", "reject_reason"
    ) == [("broken", "not_png")]


def test_topic_file_with_old_mtime_is_still_processed(spark, warehouse):
    topic = warehouse.folder_topic("traffic")
    for seq, street in enumerate(["fresh", "aged"]):
        existing_files = list_data_files(topic.path)
        publish_readings(spark, topic, [traffic_row(street=street)], seq)
        for file in list_data_files(topic.path) - existing_files:
            os.utime(file, (0, time.time() - 9 * DAY * seq))
        live.run_streams({"traffic": topic}, warehouse)
    assert collect_sorted_rows(warehouse.live("traffic").read(), "street") == [
        ("aged",),
        ("fresh",),
    ]


def test_batch_and_streaming_upserts_keep_highest_seq_in_either_order(spark, warehouse):
    topic = warehouse.folder_topic("traffic")
    load_live_table(
        make_traffic_df(spark, [traffic_row(seq=99, car=99)]), "traffic", warehouse
    )
    for seq, use_batch_merge, expected in [
        (1, True, 1),
        (3, False, 3),
        (2, True, 3),
        (5, True, 5),
        (4, False, 5),
    ]:
        if use_batch_merge:
            merge_messages(
                make_messages_df(spark, [payload(traffic_row(car=seq))], seq),
                "traffic",
                warehouse,
            )
        else:
            compact_table(warehouse.live("traffic"))
            publish_readings(spark, topic, [traffic_row(car=seq)], seq)
            live.run_streams({"traffic": topic}, warehouse)
        assert collect_sorted_rows(warehouse.live("traffic").read(), "car") == [
            (expected,)
        ]


def test_interrupted_stream_leaves_input_pending_and_resumes(spark, warehouse):
    topics = {"traffic": warehouse.folder_topic("traffic", files_per_batch=1)}
    for seq, street in enumerate("ab"):
        publish_readings(spark, topics["traffic"], [traffic_row(street=street)], seq)
    live.interrupt_streams(topics, warehouse)
    assert warehouse.live("traffic").read().count() == 1
    assert not list(Path(warehouse.checkpoint("live_traffic"), "commits").iterdir())
    live.run_streams(topics, warehouse)
    assert collect_sorted_rows(warehouse.live("traffic").read(), "street") == [
        ("a",),
        ("b",),
    ]


def test_late_message_merges_two_alerts(spark, warehouse):
    topic = warehouse.folder_topic("traffic")
    run_stream = partial(
        runner.run_together, partial(spans.start_congestion_alerts, topic, warehouse)
    )
    publish_readings(
        spark,
        topic,
        [traffic_row(NOON, car=16), traffic_row(NOON.replace(hour=13), car=20)],
    )
    run_stream()
    assert spans.read_alerts(warehouse).count() == 2

    publish_readings(
        spark, topic, [traffic_row(NOON.replace(minute=30), car=17)], first_seq=2
    )
    run_stream()
    assert collect_sorted_rows(spans.read_alerts(warehouse)) == [
        ("a", NOON, NOON.replace(hour=13), 3, 100.0)
    ]


def test_totals_retract_overwritten_readings_and_ignore_stale_updates(spark, warehouse):
    topic = warehouse.folder_topic("traffic")
    for seq, car_count, expected_total in [(5, 7, 7), (9, None, 0), (6, 3, 0)]:
        publish_readings(spark, topic, [traffic_row(car=car_count)], first_seq=seq)
        runner.run_together(partial(totals.start_vehicle_totals, topic, warehouse))
        assert collect_sorted_rows(
            warehouse.table(totals.VEHICLE_TOTALS).read(), "live_rows", "total_car"
        ) == [(1, expected_total)]


def test_messages_over_an_hour_late_go_to_side_output(spark, warehouse):
    topic = warehouse.folder_topic("traffic")
    late_event_time = NOON.replace(hour=10, minute=59, second=59)
    publish_readings(
        spark, topic, [traffic_row(NOON.replace(hour=11)), traffic_row(late_event_time)]
    )
    runner.run_together(partial(aggregates.start_late_traffic, topic, warehouse))
    assert collect_sorted_rows(
        warehouse.table(aggregates.LATE_TRAFFIC).read(), "seq", "execution_time"
    ) == [(1, late_event_time)]


def test_stateful_stream_writes_one_file_per_batch_not_per_state_partition(
    spark, warehouse
):
    topic = warehouse.folder_topic("weather")
    publish_readings(
        spark,
        topic,
        [make_weather_row(street=str(i)) for i in range(50)],
        feed="weather",
    )
    aggregates.start_current_weather(topic, warehouse).awaitTermination()
    assert len(list_data_files(f"{warehouse.root}/tables")) == 1


def test_old_windows_are_evicted_from_state_but_accept_late_messages(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(windows, "SHIFT_SECONDS", 1)
    topic = warehouse.folder_topic("weather")
    publish_readings(
        spark,
        topic,
        [make_weather_row(NOON.replace(day=day), humidity=40) for day in (1, 2, 9)],
        feed="weather",
    )
    aggregates.start_weather_rollup(topic, warehouse).awaitTermination()
    time.sleep(2 * windows.SHIFT_SECONDS)

    publish_readings(
        spark,
        topic,
        [make_weather_row(NOON.replace(day=1), humidity=80)],
        first_seq=3,
        feed="weather",
    )
    query = aggregates.start_weather_rollup(topic, warehouse)
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    rollup_df = aggregates.read_weather_rollup(warehouse)
    assert collect_sorted_rows(rollup_df, "observations", "avg_humidity") == [
        (1, 40.0),
        (1, 40.0),
        (2, 60.0),
    ]


@pytest.mark.parametrize("failing", ["traffic", "weather"])
def test_failure_in_either_stream_stops_both(spark, warehouse, failing):
    topics = {feed: warehouse.folder_topic(feed) for feed in ("traffic", "weather")}
    Path(topics[failing].path, "broken.parquet").write_text(
        "made-up damage, which no Parquet reader accepts"
    )
    with pytest.raises(StreamingQueryException):
        live.run_streams(topics, warehouse, every="1 second")
    assert spark.streams.active == []
