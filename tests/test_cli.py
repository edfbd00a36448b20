from dataclasses import replace
from datetime import datetime

import pytest

from crosswind.cli import main
from crosswind.jobs.maintenance import load_live_table
from crosswind.plans.definitions import load_sql_definition
from crosswind.sources.tables import read_table
from tests.builders import NOON, picture, table, traffic_row, make_traffic_df
from tests.compare import assert_same_table, collect_sorted_rows, run_sql


def test_pipeline_jobs_run_end_to_end(spark, sample_dir, warehouse, tmp_path):
    for feed in ("traffic", "weather"):
        warehouse.folder_topic(feed).publish(
            read_table(spark, sample_dir, f"{feed}_messages")
        )

    for command in [
        f"import-history --feed traffic --readings {sample_dir}/traffic_readings.parquet",
        "stream",
        "daily --day 2025-01-06",
        "backfill --feed traffic --before 2025-01-07",
        "repair --feed traffic",
        f"dashboard --sites {sample_dir}/sites.parquet --output {tmp_path}/panels --as-of 2025-01-07T23:00",
    ]:
        main([*command.split(), "--warehouse", warehouse.root])

    assert_same_table(
        warehouse.live("weather").read(),
        run_sql(load_sql_definition("weather_stream"), sample_dir),
    )
    deduplicated_rollup_sql = """
        SELECT street, {traffic_measures}, part_of_day, day_of_week, day, month, year
        FROM (SELECT DISTINCT * FROM {traffic_rows} UNION ALL BY NAME FROM {accepted_traffic})
        WHERE rollup_date < DATE '2025-01-07' GROUP BY ALL
    """
    assert_same_table(
        warehouse.rollup("traffic").read(), run_sql(deduplicated_rollup_sql, sample_dir)
    )
    recent_df = (
        warehouse.live("traffic")
        .read()
        .filter("execution_time >= '2025-01-07 22:50:00'")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/panels/recent_traffic").count()
        == recent_df.count()
        > 0
    )


def test_frames_are_published_once_and_loaded_into_live_table(warehouse, tmp_path):
    (tmp_path / "frames").mkdir()
    for street, bus_count in [("a", 4), ("b", 1)]:
        (tmp_path / "frames" / f"screenshot_{street}.png").write_bytes(
            picture(*[(5, 8)] * bus_count)
        )
        main(
            [
                "publish-frames",
                "--frames",
                str(tmp_path / "frames"),
                "--warehouse",
                warehouse.root,
            ]
        )
    main(["stream", "--streams", "live-traffic", "--warehouse", warehouse.root])

    assert warehouse.folder_topic("traffic").read().count() == 2
    assert collect_sorted_rows(
        warehouse.live("traffic").read(), "street", "traffic_density"
    ) == [("a", "medium"), ("b", "low")]


def test_poll_weather_publishes_nothing_when_service_is_unavailable(
    sample_dir, warehouse, tmp_path
):
    options = [
        "--sites",
        f"{sample_dir}/sites.parquet",
        "--url-template",
        tmp_path.as_uri() + "/missing/{lat}/{lon}",
    ]
    main(["poll-weather", *options, "--warehouse", warehouse.root])
    assert warehouse.folder_topic("weather").read().isEmpty()


def test_query_prints_result_or_writes_parquet(spark, sample_dir, tmp_path, capsys):
    main(["query", "wind_rose", "--data", sample_dir])
    assert "wind_direction" in capsys.readouterr().out
    main(
        ["query", "wind_rose", "--data", sample_dir, "--output", str(tmp_path / "rose")]
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "rose")),
        run_sql(load_sql_definition("wind_rose"), sample_dir),
    )


def test_query_applies_supported_options_and_rejects_others(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "query",
            "archive_traffic",
            "--data",
            awkward_dir,
            "--day",
            "2025-01-07",
            "--output",
            str(tmp_path / "day"),
        ]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "day")), "day")
    ) == {(7,)}
    options = [
        "--street",
        "hub",
        "--instant",
        "2025-01-06T01:00:00.9",
        "--zone",
        "Europe/Paris",
        "--look-back",
        "5",
    ]
    main(
        [
            "query",
            "site_freshness",
            "--data",
            awkward_dir,
            *options,
            "--output",
            str(tmp_path / "hub"),
        ]
    )
    actual = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "hub")), "street", "as_of"
    )
    assert actual == [("hub", datetime(2025, 1, 6, 2))] * 2
    with pytest.raises(SystemExit):
        main(["query", "wind_rose", "--data", awkward_dir, "--day", "2025-01-07"])


def test_stopped_feed_is_stale_relative_to_current_time(spark, warehouse, tmp_path):
    table(spark, "sites", [{"street": "a"}]).write.parquet(str(tmp_path / "sites"))
    custom_warehouse = replace(warehouse, table_names={"live_traffic": "counts"})
    load_live_table(
        make_traffic_df(spark, [traffic_row()]), "traffic", custom_warehouse
    )
    common_options = f"--warehouse {warehouse.root} --table-name live_traffic counts --sites {tmp_path}/sites"

    main(
        f"dashboard {common_options} --output {tmp_path}/panels --as-of now --zone Asia/Tokyo".split()
    )
    main(
        f"freshness {common_options} --output {tmp_path}/freshness --zone Asia/Tokyo".split()
    )

    assert spark.read.parquet(f"{tmp_path}/panels/recent_traffic").isEmpty()
    statuses = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/freshness"), "feed", "status"
    )
    assert statuses == [("traffic", "stale"), ("weather", "never")]
    with pytest.raises(SystemExit):
        main(
            f"dashboard {common_options} --output {tmp_path}/other --as-of now".split()
        )


def test_table_ddl_uses_configured_names(spark, warehouse, capsys):
    main(
        f"tables --warehouse {warehouse.root} --cassandra-keyspace city --table-name live_traffic counts".split()
    )
    statements = capsys.readouterr().out
    assert (
        statements.count("CREATE TABLE") == 4
        and '"city"."counts" (\n    street text,' in statements
    )
    assert "PRIMARY KEY ((street, execution_hour), execution_time)" in statements


def test_daily_job_requires_day_option(warehouse):
    with pytest.raises(SystemExit):
        main(["daily", "--warehouse", warehouse.root])


def test_run_day_followed_by_maintenance_commands(spark, warehouse, tmp_path, capsys):
    frames = [
        {"frame_id": i, "street": street, "captured_at": NOON}
        for i, street in enumerate("aA")
    ]
    table(spark, "sites", [{"street": "a"}]).write.parquet(f"{tmp_path}/sites")
    table(spark, "frame_detections", frames).write.parquet(f"{tmp_path}/detections")
    table(spark, "weather_responses", []).write.parquet(f"{tmp_path}/responses")
    spark.sql("SELECT 'A' AS old_street, 'a' AS new_street").write.parquet(
        f"{tmp_path}/renames"
    )
    input_options = " ".join(
        f"--{name} {tmp_path}/{name}" for name in ("sites", "detections", "responses")
    )

    for command in [
        f"run-day --day 2025-01-06 {input_options} --output {tmp_path}/panels",
        f"merge-streets --feed traffic --renames {tmp_path}/renames",
        # The topic still contains the old street ID, so a rebuild restores it and the merge must be rerun.
        "rebuild",
        f"merge-streets --feed traffic --renames {tmp_path}/renames",
        "compact --feed traffic",
    ]:
        main([*command.split(), "--warehouse", warehouse.root])

    assert collect_sorted_rows(
        warehouse.live("traffic").versions(), "street", "seq"
    ) == [("a", 1)]
    assert "before, 1 after" in capsys.readouterr().out
