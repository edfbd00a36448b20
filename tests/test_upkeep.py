"""Test compaction, street renames, rebuilds and the end-to-end pipeline, including crash recovery."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from crosswind.feeds import FEEDS
from crosswind.jobs import daily, end_to_end, maintenance, rebuild, renaming
from crosswind.plans import batch
from crosswind.sources.partitioned import PartitionedFolder
from crosswind.streaming.live import run_streams
from tests.builders import (
    NOON,
    make_messages_df,
    payload,
    table,
    traffic_row,
    make_traffic_df,
    make_weather_row,
    make_weather_df,
)
from tests.compare import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    list_data_files,
)

NEXT_NOON = NOON + timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.mark.parametrize(
    ("feed", "columns"),
    [
        ("traffic", "{traffic_reading}, traffic_density, execution_hour"),
        ("weather", "{live_weather_columns}"),
    ],
)
def test_compaction_writes_one_file_per_day_and_preserves_rows(
    spark, awkward_dir, feed, columns
):
    result_df = batch.live_table_compaction(spark, awkward_dir, feed)
    expected = run_sql(f"SELECT {columns} FROM {{live_{feed}_rows}}", awkward_dir)
    assert_same_table(result_df.drop("files_before", "files_after"), expected)
    ((files_before, files_after),) = collect_sorted_rows(
        result_df.select("files_before", "files_after").distinct()
    )
    assert (
        files_before
        > files_after
        == len({ts.date() for ts in expected["execution_time"].to_pylist()})
    )


def test_compaction_is_crash_safe_drops_superseded_rows_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    live_table = warehouse.live("traffic")
    same_file_duplicates = [
        traffic_row(NEXT_NOON, car=1),
        traffic_row(NEXT_NOON, car=2),
    ]
    for rows in (
        [traffic_row(seq=5, car=5)],
        [traffic_row(seq=3, car=3)],
        same_file_duplicates,
    ):
        maintenance.load_live_table(
            make_traffic_df(spark, rows).coalesce(1), "traffic", warehouse
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedFolder, "_overwrite_partitions", stop)
        maintenance.compact_table(live_table)
    assert collect_sorted_rows(live_table.read(), "car") == [(2,), (5,)]

    maintenance.compact_table(live_table)
    assert collect_sorted_rows(live_table.versions(), "car") == [(2,), (5,)]
    compacted_files = list_data_files(live_table.folder.path)
    assert maintenance.compact_table(live_table) == (2, 2)
    assert list_data_files(live_table.folder.path) == compacted_files


@pytest.mark.parametrize(
    ("bounds", "tasks", "most_rows"), [({}, 12, 120), ({"file_rows": 50}, 36, 60)]
)
def test_compaction_uses_one_task_per_output_file(
    spark, warehouse, monkeypatch, bounds, tasks, most_rows
):
    timestamps = [
        NOON + timedelta(days=day, seconds=second)
        for day in range(12)
        for second in range(30)
    ]
    for street in "abcd":
        readings_df = make_traffic_df(
            spark, [traffic_row(ts, street) for ts in timestamps]
        )
        maintenance.load_live_table(readings_df.coalesce(1), "traffic", warehouse)
    live_table = warehouse.live("traffic")
    rows_per_task = []
    original_rewrite = PartitionedFolder.rewrite

    def spy_on_rewrite(folder, partitions, change, gather):
        if partitions:
            rows_per_task.extend(
                collect_sorted_rows(
                    change(folder.read(partitions))
                    .groupBy(spark_partition_id())
                    .count(),
                    "count",
                )
            )
        original_rewrite(folder, partitions, change, gather)

    monkeypatch.setattr(PartitionedFolder, "rewrite", spy_on_rewrite)
    files_before, files_after = maintenance.compact_table(live_table, **bounds)

    assert (
        maintenance.compact_table(live_table, **bounds) == (files_after, files_after)
        and files_after <= tasks < files_before
    )
    assert len(rows_per_task) == tasks and max(rows_per_task) <= (most_rows,)
    assert collect_sorted_rows(live_table.read(), "street", "execution_time") == [
        (street, ts) for street in "abcd" for ts in timestamps
    ]


def renames(spark, *pairs):
    return spark.createDataFrame(list(pairs), "old_street string, new_street string")


def test_merge_streets_recovers_from_crash_and_skips_unaffected_partitions(
    spark, warehouse, monkeypatch
):
    rows = [
        make_weather_row(humidity=20),
        make_weather_row(street="A", humidity=60),
        make_weather_row(NEXT_NOON),
    ]
    for load in (
        maintenance.import_history,
        maintenance.load_live_table,
        maintenance.load_rollup_table,
    ):
        load(make_weather_df(spark, rows), "weather", warehouse)
    unaffected_files = {
        file
        for file in list_data_files(warehouse.root)
        if file.parent.name.endswith("7")
    }

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(renaming, "roll_up_lake", stop)
        renaming.merge_streets(renames(spark, ("A", "a")), "weather", warehouse)
    for _ in range(2):
        renaming.merge_streets(renames(spark, ("A", "a")), "weather", warehouse)
        archived_rows = collect_sorted_rows(
            warehouse.lake("weather").read(), "street", "renamed_from"
        )
        assert archived_rows == [("a", None), ("a", None), ("a", "A")]
        assert collect_sorted_rows(
            warehouse.live("weather").read(), "street", "humidity"
        ) == [("a", 50), ("a", 60)]
        assert collect_sorted_rows(
            warehouse.rollup("weather").read(), "street", "avg_humidity"
        ) == [("a", 40), ("a", 50)]
    assert len(unaffected_files) == 3 and unaffected_files <= list_data_files(
        warehouse.root
    )


@pytest.mark.parametrize("second", [("b", "c"), ("a", "c")])
def test_rejects_chained_and_conflicting_renames(spark, warehouse, second):
    with pytest.raises(ValueError, match="renamed twice"):
        renaming.merge_streets(renames(spark, ("a", "b"), second), "traffic", warehouse)


def test_rebuild_from_lakes_is_idempotent_and_preserves_streamed_updates(
    spark, warehouse
):
    topics = {feed: warehouse.folder_topic(feed) for feed in FEEDS}
    history_rows = [traffic_row(seq=90, car=1), traffic_row(street="b", seq=91, car=1)]
    maintenance.import_history(
        make_traffic_df(spark, history_rows), "traffic", warehouse
    )
    backfill_topic = replace(topics["traffic"], path=f"{warehouse.root}/forgotten")
    backfill_topic.publish(make_messages_df(spark, [payload(traffic_row(car=3))]))
    maintenance.backfill(backfill_topic, "traffic", NEXT_NOON.date(), warehouse)
    lake_dfs = {feed: warehouse.lake(feed).read() for feed in FEEDS}
    target_warehouse = replace(
        warehouse, table_names={"live_traffic": "counts", "traffic_rollup": "means"}
    )

    rebuild.rebuild_serving(lake_dfs, topics, target_warehouse)
    topics["traffic"].publish(
        make_messages_df(spark, [payload(traffic_row(street="b", car=8))], first_seq=1)
    )
    run_streams({"traffic": topics["traffic"]}, target_warehouse)
    rebuild.rebuild_serving(lake_dfs, topics, target_warehouse)

    assert collect_sorted_rows(
        target_warehouse.live("traffic").read(), "street", "car"
    ) == [("a", 3), ("b", 8)]
    assert collect_sorted_rows(
        target_warehouse.rollup("traffic").read(), "street", "car_per_observation"
    ) == [("a", 2), ("b", 1)]
    defined_tables = collect_sorted_rows(
        target_warehouse.table(rebuild.TABLE_DEFINITIONS).read(), "table_name"
    )
    assert defined_tables == [
        ("counts",),
        ("live_weather",),
        ("means",),
        ("weather_rollup",),
    ]


@pytest.mark.parametrize(
    "names", [{"live": "x"}, {"live_traffic": "live_weather"}, {"live_traffic": "../x"}]
)
def test_rejects_invalid_table_names(warehouse, names):
    with pytest.raises(ValueError):
        replace(warehouse, table_names=names)


def test_run_day_retry_after_crash_creates_no_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    car_detection = {"class_id": 2, "confidence": 0.9}
    frames = [
        {"frame_id": 1, "street": "a", "captured_at": NOON, "boxes": [car_detection]},
        {"frame_id": 2},
    ]
    sites_df = table(spark, "sites", [{"street": "a"}, {"street": "b"}])
    input_dfs = (
        sites_df,
        table(spark, "frame_detections", frames),
        table(spark, "weather_responses", []),
    )
    topics = {feed: warehouse.folder_topic(feed) for feed in FEEDS}

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, "roll_up_lake", stop)
        end_to_end.run_day(
            *input_dfs, topics, NOON.date(), warehouse, str(tmp_path / "panels")
        )
    summary_df = end_to_end.run_day(
        *input_dfs, topics, NOON.date(), warehouse, str(tmp_path / "panels"), street="a"
    )

    assert collect_sorted_rows(
        summary_df, "street", "vehicle_total", "traffic_periods"
    ) == [("a", 1, 1)]
    assert (
        topics["traffic"].read().count() == 2
        and warehouse.lake("traffic").read().count() == 1
    )
    for job in ("live_traffic", "archive_traffic"):
        assert collect_sorted_rows(
            warehouse.rejects(job).versions(), "seq", "reject_reason"
        ) == [(2, "no_street")]
