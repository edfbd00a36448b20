from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from crosswind.jobs import dashboard
from crosswind.jobs.dashboard import refresh_dashboard
from crosswind.jobs.maintenance import load_live_table, load_rollup_table
from crosswind.operators import panels
from crosswind.operators.sites import filter_by_display_name
from crosswind.plans import inputs, serving
from crosswind.plans.definitions import load_sql_definition
from crosswind.sources.warehouse import Warehouse
from tests.builders import (
    NOON,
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
    count_shuffled_rows,
    get_operators_before_shuffle,
)

PER_STREET_QUERIES = [
    "live_traffic",
    "live_weather",
    "latest_weather",
    "recent_traffic",
    "vehicle_mix",
    "traffic_trend",
    "weather_trend",
]


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark)
    for feed, readings_df in inputs.read_feed_tables(
        spark, awkward_dir, "readings"
    ).items():
        load_live_table(readings_df, feed, warehouse)
        load_rollup_table(readings_df, feed, warehouse)
    return warehouse


def test_all_panels_match_standalone_queries(spark, awkward_dir, loaded, tmp_path):
    refresh_dashboard(inputs.sites(spark, awkward_dir), loaded, str(tmp_path))

    float_cast_sql = "SELECT COLUMNS(lambda c: NOT regexp_matches(c, '{0}')), COLUMNS('{0}')::FLOAT::DOUBLE FROM ({1})"
    sql_by_panel = {
        "current_weather": load_sql_definition("latest_weather"),
        **{
            name: load_sql_definition(name)
            for name in ("recent_traffic", "vehicle_mix", "street_comparison")
        },
        "weather_trend": float_cast_sql.format(
            "^avg_", load_sql_definition("weather_trend")
        ),
        "traffic_trend": float_cast_sql.format(
            "_per_", load_sql_definition("traffic_trend")
        ),
    }
    for panel, sql in sql_by_panel.items():
        panel_df = spark.read.parquet(str(tmp_path / panel))
        assert_same_table(panel_df.drop("exact_temperature"), run_sql(sql, awkward_dir))

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        refresh_dashboard(inputs.sites(spark, awkward_dir), loaded, str(tmp_path))


def test_display_name_filters_all_panels_except_street_comparison(
    spark, awkward_dir, loaded, tmp_path
):
    summary_df = refresh_dashboard(
        inputs.sites(spark, awkward_dir),
        loaded,
        str(tmp_path),
        display_name="The Square",
    )

    expected_sql = f"SELECT * FROM ({load_sql_definition('dashboard_refresh')}) WHERE display_name = 'The Square'"
    assert_same_table(summary_df, run_sql(expected_sql, awkward_dir))
    for panel in tmp_path.iterdir():
        streets = {
            street
            for (street,) in collect_sorted_rows(
                spark.read.parquet(str(panel)), "street"
            )
        }
        assert (streets <= {"square_0", "square_1"}) == (
            panel.name != "street_comparison"
        )


@pytest.mark.parametrize("listed", [0, dashboard.MAX_LISTED_STREETS])
def test_site_filter_is_pushed_down_or_falls_back_to_join(
    spark, awkward_dir, loaded, tmp_path, written_plans, monkeypatch, listed
):
    monkeypatch.setattr(dashboard, "MAX_LISTED_STREETS", listed)
    refresh_dashboard(
        inputs.sites(spark, awkward_dir), loaded, str(tmp_path), display_name="Hub"
    )
    assert sum("EqualTo(street,hub)" in plan for plan in written_plans) == (
        5 if listed else 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "current_weather")), "street"
    ) == [("hub",)]


def test_refresh_reads_only_changed_date_partitions(spark, warehouse, tmp_path):
    sites_df = table(spark, "sites", [{"street": "a"}])
    times = [NOON + timedelta(days=days) for days in range(3)]
    load_live_table(
        make_traffic_df(spark, [traffic_row(time, car=1) for time in times]),
        "traffic",
        warehouse,
    )
    load_live_table(
        make_weather_df(spark, [make_weather_row(NOON)]), "weather", warehouse
    )
    refresh_dashboard(sites_df, warehouse, str(tmp_path / "first"))

    for file in Path(warehouse.root).glob(
        "tables/live_*/key_date=2025-01-06/*.parquet"
    ):
        file.write_text("made-up damage, which would fail any reader of this file")
    load_live_table(
        make_traffic_df(spark, [traffic_row(times[1], seq=9, car=7)]),
        "traffic",
        warehouse,
    )

    summary_df = refresh_dashboard(sites_df, warehouse, str(tmp_path / "second"))
    assert collect_sorted_rows(
        summary_df, "weather_time", "vehicle_total", "mean_car", "recent_rows"
    ) == [(NOON, 9, 3.0, 1)]


def test_live_rows_are_shuffled_unsorted_then_partially_aggregated(spark, warehouse):
    streets = "abcdefghij"
    times = [NOON + timedelta(minutes=minute) for minute in range(60)]
    readings = [
        traffic_row(time, street, car=2) for time in times for street in streets
    ]
    load_live_table(make_traffic_df(spark, readings), "traffic", warehouse)
    live_table = warehouse.live("traffic")

    sums_df = panels.vehicle_sums(live_table.resolve(live_table.versions()), "key_date")

    assert get_operators_before_shuffle(sums_df) == {"Scan", "Project"}
    assert count_shuffled_rows(sums_df) == len(readings) + len(streets)
    assert collect_sorted_rows(sums_df, "street", "car_sum") == [
        (street, 120) for street in streets
    ]


def test_display_name_can_match_multiple_streets(spark, awkward_dir):
    sites_df = inputs.sites(spark, awkward_dir)
    assert collect_sorted_rows(
        filter_by_display_name(sites_df, "The Square"), "street"
    ) == [("square_0",), ("square_1",)]
    assert filter_by_display_name(sites_df, "the square").isEmpty()


@pytest.mark.parametrize("name", PER_STREET_QUERIES)
def test_street_filter_applies_to_empty_string(spark, awkward_dir, name):
    expected = run_sql(
        f"SELECT * FROM ({load_sql_definition(name)}) WHERE street = ''", awkward_dir
    )
    assert_same_table(getattr(serving, name)(spark, awkward_dir, street=""), expected)


@pytest.mark.parametrize("name", ["traffic_history", "weather_history"])
def test_display_name_filters_history(spark, awkward_dir, name):
    expected = run_sql(
        f"SELECT * FROM ({load_sql_definition(name)}) WHERE street = 'hub'", awkward_dir
    )
    assert_same_table(
        getattr(serving, name)(spark, awkward_dir, display_name="Hub"), expected
    )


def test_look_back_window_has_inclusive_start_and_no_upper_bound(spark):
    times = [NOON + timedelta(seconds=seconds) for seconds in (-601, -600, 0, 5)]
    readings_df = make_traffic_df(spark, map(traffic_row, times))
    assert collect_sorted_rows(panels.filter_recent(readings_df, NOON), "seq") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        panels.filter_recent(readings_df, look_back=timedelta(seconds=5)), "seq"
    ) == [(2,), (3,)]


def test_vehicle_mix_has_zero_totals_and_null_shares_without_vehicles(spark):
    mix_df = panels.vehicle_mix(
        panels.vehicle_statistics(make_traffic_df(spark, [traffic_row(car=None)]))
    )
    assert collect_sorted_rows(mix_df, "total", "share") == [(0, None)] * 5
