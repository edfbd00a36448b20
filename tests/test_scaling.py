"""Test query plan properties that affect scalability but are not visible in results on small tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, lit, when

from crosswind.analytics.spatial import flag_temperature_outliers
from crosswind.analytics.traffic_series import (
    find_congestion_episodes,
    add_rolling_scores,
)
from crosswind.functions.clock import DAY, add_seconds, timestamp_ntz_literal
from crosswind.jobs.maintenance import import_history
from crosswind.operators import frames
from crosswind.operators.frames import mark_stale, select_frames
from crosswind.operators.readings import HourSet
from crosswind.operators.sites import with_site
from crosswind.plans import serving, traffic
from crosswind.plans.definitions import load_sql_definition
from crosswind.schemas import VEHICLES
from crosswind.sources.lake import read_hours
from crosswind.sources.tables import read_table
from tests.builders import NOON, traffic_row, make_traffic_df
from tests.compare import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.sessions import settings


@pytest.mark.parametrize(
    "query", [serving.live_traffic, serving.latest_weather, serving.vehicle_mix]
)
def test_street_filter_is_pushed_down(spark, sample_dir, query):
    assert "EqualTo(street,hub)" in get_physical_plan(
        query(spark, sample_dir, street="hub")
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(serving.weather_trend(spark, sample_dir)),
    )
    assert (
        read_schema
        == "street:string,temperature:float,humidity:float,execution_time:timestamp_ntz"
    )


@pytest.mark.parametrize(
    "query", [serving.live_weather, serving.latest_weather, traffic.busiest_streets]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_site_join_splits_skewed_partition_when_too_large_to_broadcast(spark):
    street_col = when(col("id") % 3 == 0, "0").otherwise(col("id").cast("string"))
    readings_df = spark.range(0, 90_000, 1, 16).withColumn("street", street_col)
    sites_df = spark.range(90_000).select(col("id").cast("string").alias("street"))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, large_table_conf):
        joined_df = with_site(readings_df, sites_df)
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_time_series_queries_handle_days_of_per_second_readings(spark):
    seconds = 3 * DAY
    readings_df = spark.range(seconds).select(
        col("id").alias("seq"),
        lit("hub").alias("street"),
        add_seconds(timestamp_ntz_literal(NOON), col("id")).alias("execution_time"),
        *[lit(4).alias(vehicle) for vehicle in VEHICLES],
    )
    end_time = NOON + timedelta(seconds=seconds - 1)
    assert collect_sorted_rows(find_congestion_episodes(readings_df)) == [
        ("hub", NOON, end_time, seconds - 1, seconds, 98.0, 98.0)
    ]
    assert (
        add_rolling_scores(readings_df)
        .filter("readings_10m = 601 AND mean_60m = 98")
        .count()
        == seconds - 600
    )


@pytest.mark.parametrize("block_seconds", [(), (60,), (2, 600, DAY)])
def test_stale_frames_are_independent_of_block_size(spark, awkward_dir, block_seconds):
    frames_df = select_frames(read_table(spark, awkward_dir, "camera_frames"))
    assert_same_table(
        mark_stale(frames_df, block_seconds),
        run_sql(load_sql_definition("stale_frames"), awkward_dir),
    )


def test_per_street_window_sorts_only_one_row_per_hour(spark, monkeypatch):
    window_row_counts = []
    original_with_earlier = frames._with_earlier

    def with_earlier_spy(df, block_seconds):
        if not block_seconds:
            window_row_counts.append(df.count())
        return original_with_earlier(df, block_seconds)

    monkeypatch.setattr(frames, "_with_earlier", with_earlier_spy)
    files_df = spark.range(7200).select(
        concat("id", lit("/screenshot_hub.png")).alias("file_path"),
        add_seconds(timestamp_ntz_literal(NOON), col("id")).alias("modified_at"),
        lit(b"the same picture").alias("file_bytes"),
    )
    assert collect_sorted_rows(
        mark_stale(select_frames(files_df)).groupBy("fresh_path").count()
    ) == [("0/screenshot_hub.png", 7200)]
    assert window_row_counts == [2, 2]


def test_traffic_anomalies_aggregate_score_counts_before_window(
    spark, sample_dir, written_plans
):
    result_df = traffic.traffic_anomalies(spark, sample_dir)
    assert "Window" not in get_physical_plan(result_df)
    operators = re.findall(r"(Window|HashAggregate) \(\d+\)", written_plans[-1])
    assert (
        operators[-2:] == ["HashAggregate"] * 2
        and "percentile" not in written_plans[-1]
    )


def test_neighbour_medians_scale_to_many_colocated_sites(spark):
    streets_df = spark.range(20_001).withColumn("street", col("id").cast("string"))
    sites_df = streets_df.withColumns(
        {"lat": when(col("id") == 0, 10.001).otherwise(10.0), "lon": lit(5.0)}
    )
    kelvin_col = (280 + col("id") / 1024).cast("float").alias("temperature")
    flagged_df = flag_temperature_outliers(
        streets_df.select(
            "street", timestamp_ntz_literal(NOON).alias("execution_time"), kelvin_col
        ),
        sites_df,
    )
    medians = collect_sorted_rows(
        flagged_df.filter("street % 10000 = 0"),
        "street",
        "neighbours",
        "neighbour_temperature",
    )
    expected = [("0", 10_000.5), ("10000", 10_000), ("20000", 9_999.5)]
    assert medians == [
        (street, 20_000, pytest.approx(6.85 + rank / 1024)) for street, rank in expected
    ]


def test_micro_batch_reads_only_affected_hours_from_lake(spark, warehouse):
    timestamps = [NOON + timedelta(hours=hours) for hours in (0, 1, 24, 25)]
    import_history(
        make_traffic_df(spark, map(traffic_row, timestamps)), "traffic", warehouse
    )
    batch_df = make_traffic_df(spark, map(traffic_row, [timestamps[0], timestamps[3]]))
    lake_df = read_hours(warehouse.lake("traffic"), HourSet.of(batch_df))
    assert collect_sorted_rows(lake_df, "execution_time") == [
        (timestamps[0],),
        (timestamps[3],),
    ]
    assert "GreaterThanOrEqual(time_of_day,12:00:00)" in get_physical_plan(lake_df)
