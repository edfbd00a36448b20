from datetime import date, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from crosswind.jobs import daily, maintenance
from crosswind.sources.partitioned import PartitionedFolder
from crosswind.sources.topics import FolderTopic
from tests.builders import (
    NOON,
    make_messages_df,
    payload,
    traffic_row,
    make_traffic_df,
    make_weather_row,
    make_weather_df,
)
from tests.compare import collect_sorted_rows, list_data_files

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
ONE_DAY = timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def topics(spark, warehouse):
    readings = {
        "traffic": [
            traffic_row(car=2),
            traffic_row(car=2),
            traffic_row(car=8),
            traffic_row(NOON + ONE_DAY, car=1),
        ],
        "weather": [
            make_weather_row(humidity=40),
            make_weather_row(NOON + ONE_DAY, humidity=60),
        ],
    }
    for feed, rows in readings.items():
        warehouse.folder_topic(feed).publish(
            make_messages_df(
                spark, ["heartbeat", *[payload(row, feed) for row in rows]]
            )
        )
    return {feed: warehouse.folder_topic(feed) for feed in readings}


def read_traffic_rollups(warehouse):
    return collect_sorted_rows(
        warehouse.rollup("traffic").read(), "day", "part_of_day", "car_per_observation"
    )


def test_rerun_overwrites_only_target_day_partition(spark, warehouse, topics):
    daily.run_daily(topics, MONDAY, warehouse)
    daily.run_daily(topics, TUESDAY, warehouse)
    tuesday_files = list_data_files(
        f"{warehouse.root}/lake/traffic/year=2025/month=1/day=7"
    )
    topics["traffic"].publish(
        make_messages_df(spark, [payload(traffic_row(car=12))], first_seq=100)
    )

    daily.run_daily(topics, MONDAY, warehouse)

    assert collect_sorted_rows(warehouse.lake("traffic").read(), "day", "car") == [
        (6, 2),
        (6, 2),
        (6, 8),
        (6, 12),
        (7, 1),
    ]
    assert tuesday_files and tuesday_files <= list_data_files(warehouse.root)
    assert read_traffic_rollups(warehouse) == [
        (6, "afternoon", 6.0),
        (7, "afternoon", 1.0),
    ]
    assert collect_sorted_rows(
        warehouse.rollup("weather").read(), "day", "avg_humidity"
    ) == [(6, 40.0), (7, 60.0)]
    rejects_df = warehouse.rejects("archive_traffic").versions()
    assert collect_sorted_rows(rejects_df, "payload", "reject_reason") == [
        ("heartbeat", "unreadable")
    ]


def test_rerun_recovers_from_crash_before_rollups(warehouse, topics, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, "roll_up_lake", stop)
        daily.run_daily(topics, MONDAY, warehouse)
    daily.run_daily(topics, MONDAY, warehouse)
    assert warehouse.lake("traffic").read().count() == 3
    assert read_traffic_rollups(warehouse) == [(6, "afternoon", 4.0)]


def make_leftover_topics(spark, warehouse, car_counts, first_seq):
    topic = FolderTopic(spark, f"{warehouse.root}/remnant")
    topic.publish(
        make_messages_df(
            spark, [payload(traffic_row(car=count)) for count in car_counts], first_seq
        )
    )
    return {"traffic": topic}


def test_rerun_with_fewer_readings_overwrites_partition(spark, warehouse, topics):
    daily.run_daily(topics, MONDAY, warehouse)
    daily.run_daily(
        make_leftover_topics(spark, warehouse, [8], first_seq=3), MONDAY, warehouse
    )
    assert collect_sorted_rows(warehouse.lake("traffic").read(), "car") == [(8,)]
    assert read_traffic_rollups(warehouse) == [(6, "afternoon", 8.0)]


def test_overwrite_protection_detects_expired_message_when_late_arrival_preserves_count(
    spark, warehouse, topics
):
    for _ in range(2):
        daily.archive_day(topics["traffic"], "traffic", MONDAY, warehouse, protect=True)
    with pytest.raises(daily.IncompleteDay):
        daily.run_daily(
            make_leftover_topics(spark, warehouse, [2, 8, 9], first_seq=2),
            MONDAY,
            warehouse,
            protect=True,
        )
    assert collect_sorted_rows(warehouse.lake("traffic").read(), "car") == [
        (2,),
        (2,),
        (8,),
    ]


def test_archive_skips_messages_before_received_since(warehouse, topics):
    daily.archive_day(
        topics["traffic"],
        "traffic",
        MONDAY,
        warehouse,
        received_since=NOON + timedelta(seconds=1),
    )
    assert not list_data_files(f"{warehouse.root}/lake") and not list_data_files(
        f"{warehouse.root}/tables"
    )
    daily.archive_day(
        topics["traffic"], "traffic", MONDAY, warehouse, received_since=NOON
    )
    assert warehouse.lake("traffic").read().count() == 3


def test_archive_supports_append_mode(warehouse, topics):
    for _ in range(2):
        daily.archive_day(topics["traffic"], "traffic", TUESDAY, warehouse, append=True)
    assert warehouse.lake("traffic").read().count() == 2


@pytest.mark.parametrize(
    "blocked",
    ["lake/weather", "tables/traffic_rollup", "tables/archive_traffic_rejects"],
)
def test_write_failure_fails_job(warehouse, topics, blocked):
    blocking_file = Path(warehouse.root, blocked)
    blocking_file.parent.mkdir(parents=True)
    blocking_file.write_text("a file where a folder must go")
    with pytest.raises(Py4JJavaError):
        daily.run_daily(topics, MONDAY, warehouse)


def test_backfill_appends_only_missing_rows_and_is_idempotent(spark, warehouse, topics):
    maintenance.import_history(
        make_traffic_df(spark, [traffic_row(NOON - ONE_DAY, seq=101, car=1)]),
        "traffic",
        warehouse,
    )
    daily.run_daily(topics, MONDAY, warehouse)
    daily.run_daily(topics, TUESDAY, warehouse)
    existing_files = list_data_files(f"{warehouse.root}/lake")
    late_rows = [
        traffic_row(car=12),
        traffic_row(NOON - ONE_DAY, car=3),
        traffic_row(NOON + ONE_DAY, car=99),
    ]
    topics["traffic"].publish(
        make_messages_df(spark, map(payload, late_rows), first_seq=100)
    )

    for _ in range(2):
        refreshed_df = maintenance.backfill(
            topics["traffic"], "traffic", TUESDAY, warehouse
        )
        assert collect_sorted_rows(
            refreshed_df, "day", "late_rows", "observations"
        ) == [(5, 1, 2), (6, 1, 4)]
        assert read_traffic_rollups(warehouse) == [
            (5, "afternoon", 2.0),
            (6, "afternoon", 6.0),
            (7, "afternoon", 1.0),
        ]
        assert warehouse.lake("traffic").read().count() == 7
    assert existing_files <= list_data_files(f"{warehouse.root}/lake")


def test_merge_is_idempotent(spark, warehouse, topics):
    maintenance.load_live_table(
        make_traffic_df(spark, [traffic_row(seq=999, car=5)]), "traffic", warehouse
    )
    for _ in range(2):
        maintenance.merge_messages(topics["traffic"].read(), "traffic", warehouse)
        assert collect_sorted_rows(
            warehouse.live("traffic").read(), "execution_time", "car"
        ) == [(NOON, 8), (NOON + ONE_DAY, 1)]
        assert warehouse.rejects("merge_traffic").versions().count() == 1


@pytest.fixture
def damaged_lake(spark, warehouse):
    duplicate = make_weather_row(seq=1, humidity=20)
    rows = [
        duplicate,
        duplicate,
        duplicate,
        make_weather_row(seq=2, humidity=20),
        make_weather_row(seq=3, street="b", humidity=80),
    ]
    maintenance.import_history(
        make_weather_df(spark, [*rows, make_weather_row(NOON + ONE_DAY, seq=4)]),
        "weather",
        warehouse,
    )
    return warehouse.lake("weather")


def test_repair_rewrites_only_partitions_with_duplicates(damaged_lake):
    clean_partition_files = list_data_files(
        f"{damaged_lake.path}/year=2025/month=1/day=7"
    )
    report_df = maintenance.repair_lake(damaged_lake, "humidity")
    assert collect_sorted_rows(report_df) == [
        (MONDAY, 5, 3, 1, 32.0, 40.0),
        (TUESDAY, 1, 1, 0, 50.0, 50.0),
    ]
    files_after_repair = list_data_files(damaged_lake.path)
    assert clean_partition_files < files_after_repair and len(files_after_repair) == 2

    assert collect_sorted_rows(
        maintenance.repair_lake(damaged_lake, "humidity"), "rows_before", "rows_after"
    ) == [(1, 1), (3, 3)]
    assert list_data_files(damaged_lake.path) == files_after_repair


def test_repair_processes_only_selected_days(damaged_lake):
    report_df = maintenance.repair_lake(damaged_lake, "humidity", days=[TUESDAY])
    assert collect_sorted_rows(report_df, "lake_date", "streets_affected") == [
        (TUESDAY, 0)
    ]
    assert damaged_lake.read().count() == 6


def test_repair_crash_during_partition_overwrite_loses_no_rows(
    damaged_lake, monkeypatch
):
    def delete_partition_and_crash(*_):
        for file in list_data_files(f"{damaged_lake.path}/year=2025/month=1/day=6"):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            PartitionedFolder, "_overwrite_partitions", delete_partition_and_crash
        )
        maintenance.repair_lake(damaged_lake, "humidity")
    expected = [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(damaged_lake.read(), "seq") == expected

    maintenance.repair_lake(damaged_lake, "humidity")
    assert collect_sorted_rows(damaged_lake.read(), "seq") == expected
    assert (
        collect_sorted_rows(damaged_lake.spark.read.parquet(damaged_lake.path), "seq")
        == expected
    )
