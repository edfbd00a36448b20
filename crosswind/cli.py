"""Command-line interface. Each command runs one job; cluster configuration comes from ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosswind.analytics.feed_health import site_freshness
from crosswind.feeds import FEEDS, get_feed
from crosswind.functions.boxes import DEFAULT_THRESHOLD
from crosswind.functions.clock import local_time
from crosswind.jobs import daily, dashboard, maintenance, rebuild, renaming
from crosswind.jobs.captures import CapturePublisher
from crosswind.jobs.end_to_end import run_day
from crosswind.operators.panels import LOOK_BACK
from crosswind.operators.polling import make_live_service
from crosswind.operators.readings import filter_by_street
from crosswind.plans import (
    batch,
    health,
    ingest,
    predictions,
    serving,
    streams,
    traffic,
    weather,
)
from crosswind.schemas import SITE, TableLayout, to_ddl
from crosswind.session import build_session
from crosswind.sources.keyed import ConnectorTable, require_parquet_table
from crosswind.sources.topics import KafkaTopic, Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.sources.weather_client import http_client_factory
from crosswind.streaming import aggregates, live, producers, spans, totals
from crosswind.streaming.runner import run_together
from crosswind.vision.detectors import OnnxDetector, PatchDetector
from crosswind.vision.png import decode_colour, decode_grey_png

# Stream name -> (start function, feeds whose topics it consumes).
STREAMS = {
    "live-traffic": (partial(live.start_live_table, feed="traffic"), ["traffic"]),
    "live-weather": (partial(live.start_live_table, feed="weather"), ["weather"]),
    "traffic-lake": (partial(live.start_lake_ingest, feed="traffic"), ["traffic"]),
    "weather-lake": (partial(live.start_lake_ingest, feed="weather"), ["weather"]),
    "traffic-windows": (aggregates.start_traffic_windows, ["traffic"]),
    "late-traffic": (aggregates.start_late_traffic, ["traffic"]),
    "current-weather": (aggregates.start_current_weather, ["weather"]),
    "weather-rollup": (aggregates.start_weather_rollup, ["weather"]),
    "street-hours": (aggregates.start_street_hours, ["traffic", "weather"]),
    "vehicle-totals": (totals.start_vehicle_totals, ["traffic"]),
    "congestion-alerts": (spans.start_congestion_alerts, ["traffic"]),
    "silence-watch": (spans.start_silence_watch, ["traffic"]),
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        streams,
        batch,
        serving,
        health,
        traffic,
        weather,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_REPAIR_MEASURES = {"traffic": "car", "weather": "humidity"}
_EVERY_HELP = 'trigger interval, such as "10 seconds"; without it, run once and end'
_OUTPUT_HELP = (
    "new folder for the result as Parquet; without it, the first rows are printed"
)
_NOW = "now"


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _instant(text: str) -> datetime:
    return datetime.now(timezone.utc) if text == _NOW else datetime.fromisoformat(text)


# Parameters of the predefined queries that are exposed as CLI options, mapped to their parsers.
_QUERY_PARAMETERS: dict[str, Callable[[str], object]] = {
    **dict.fromkeys(("street", "display_name", "zone", "capture_folder"), str),
    **dict.fromkeys(("day", "before", "cut_over", "train_before"), date.fromisoformat),
    "as_of": datetime.fromisoformat,
    "instant": _instant,
    "look_back": _minutes,
    "threshold": float,
}


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    def build_cassandra_table(layout: TableLayout) -> ConnectorTable:
        options = {"keyspace": args.cassandra_keyspace, "table": layout.name}
        write_time_option = "writetime" if args.ordered_writes else None
        return ConnectorTable(
            spark, layout, "org.apache.spark.sql.cassandra", options, write_time_option
        )

    return Warehouse(
        spark,
        args.warehouse,
        build_cassandra_table if args.cassandra_keyspace else None,
        dict(args.table_name),
    )


def _get_topic(spark: SparkSession, args: argparse.Namespace, feed: str) -> Topic:
    if args.kafka:
        return KafkaTopic(
            spark, args.kafka, get_feed(feed).topic, dict(args.kafka_option)
        )
    return _build_warehouse(spark, args).folder_topic(feed)


def _get_topics(spark: SparkSession, args: argparse.Namespace) -> dict[str, Topic]:
    return {feed: _get_topic(spark, args, feed) for feed in FEEDS}


def _read_sites(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(to_ddl(SITE)).parquet(args.sites)


def _publish_frames(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the vehicles in a folder's new and overwritten frames and publish the counts."""
    publisher = CapturePublisher(
        _get_topic(spark, args, "traffic"),
        _build_warehouse(spark, args),
        (
            partial(OnnxDetector, args.model, args.threshold)
            if args.model
            else PatchDetector
        ),
        decode_colour if args.model else decode_grey_png,
        args.threshold,
    )
    producers.start_folder_watcher(
        args.frames, publisher, args.every
    ).awaitTermination()


def _poll_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the weather service for every site and publish the responses."""
    service = make_live_service(
        http_client_factory(args.url_template), args.parallel_calls
    )
    topic = _get_topic(spark, args, "weather")
    warehouse = _build_warehouse(spark, args)
    producers.start_weather_poller(
        _read_sites(spark, args), service, topic, warehouse, args.every
    ).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming queries concurrently. Defaults to the two live table streams."""
    warehouse = _build_warehouse(spark, args)

    def start_stream(name: str) -> StreamingQuery:
        start_fn, feeds = STREAMS[name]
        return start_fn(
            *[_get_topic(spark, args, feed) for feed in feeds],
            warehouse=warehouse,
            every=args.every,
        )

    run_together(*[partial(start_stream, name) for name in args.streams])


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive and roll up one day of both feeds."""
    daily.run_daily(
        _get_topics(spark, args),
        args.day,
        _build_warehouse(spark, args),
        args.protect,
        args.received_since,
    )


def _run_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the pipeline end to end for one day, from logged detections and weather responses to the dashboard."""
    inputs = (
        _read_sites(spark, args),
        spark.read.parquet(args.detections),
        spark.read.parquet(args.responses),
    )
    run_day(
        *inputs,
        _get_topics(spark, args),
        args.day,
        _build_warehouse(spark, args),
        args.output,
        args.as_of,
        args.street,
    ).show()


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the Cassandra DDL for the four serving tables."""
    for table in _build_warehouse(spark, args).serving_tables():
        print(rebuild.create_statement(table.layout, args.cassandra_keyspace))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the serving tables, load them from the lakes and catch up from the topics."""
    warehouse = _build_warehouse(spark, args)
    rebuild.rebuild_serving(
        {feed: warehouse.lake(feed).read() for feed in FEEDS},
        _get_topics(spark, args),
        warehouse,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the files of a live table. Its stream must be stopped first."""
    files_before, files_after = maintenance.compact_table(
        require_parquet_table(_build_warehouse(spark, args).live(args.feed))
    )
    print(f"{files_before} files before, {files_after} after")


def _merge_streets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate stored history from old street ids to new ones."""
    renaming.merge_streets(
        spark.read.parquet(args.renames), args.feed, _build_warehouse(spark, args)
    )


def _freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the freshness of each site's feeds in the live tables."""
    readings = {feed: _build_warehouse(spark, args).live(feed).read() for feed in FEEDS}
    sites = filter_by_street(_read_sites(spark, args), args.street)
    _write_or_show(
        site_freshness(
            sites, readings, local_time(args.zone, args.instant), args.look_back
        ),
        args,
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a Parquet table of typed readings into a lake and compute its rollups."""
    warehouse = _build_warehouse(spark, args)
    maintenance.import_history(spark.read.parquet(args.readings), args.feed, warehouse)
    daily.roll_up_lake(args.feed, warehouse)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill archived days with late-arriving messages and refresh their rollups."""
    refreshed = maintenance.backfill(
        _get_topic(spark, args, args.feed),
        args.feed,
        args.before,
        _build_warehouse(spark, args),
    )
    refreshed.groupBy("rollup_date").sum("late_rows").orderBy("rollup_date").show()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate a lake and recompute its rollups."""
    warehouse = _build_warehouse(spark, args)
    report = maintenance.repair_lake(
        warehouse.lake(args.feed), _REPAIR_MEASURES[args.feed], args.days
    )
    daily.roll_up_lake(args.feed, warehouse, args.days)
    report.filter("streets_affected > 0").orderBy("lake_date").show()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the data for the six dashboard panels to a new folder."""
    dashboard.refresh_dashboard(
        _read_sites(spark, args),
        _build_warehouse(spark, args),
        args.output,
        args.site,
        args.as_of,
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(
        QUERIES[args.name](spark, args.data, **_get_query_arguments(args)), args
    )


def _get_query_arguments(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in _QUERY_PARAMETERS
        if getattr(args, name) is not None
    }


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the lakes, tables and checkpoints",
    )
    storage_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="without it, topics are folders in the warehouse",
    )
    storage_parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    storage_parser.add_argument(
        "--cassandra-keyspace", help="keep the live and rollup tables in this keyspace"
    )
    storage_parser.add_argument(
        "--ordered-writes",
        action="store_true",
        help="in Cassandra, let the greatest seq win",
    )
    storage_parser.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("USUAL", "OWN"),
        help="rename a serving table",
    )

    parser = argparse.ArgumentParser(
        prog="crosswind",
        fromfile_prefix_chars="@",
        epilog="@FILE holds more arguments.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], with_storage_options: bool = True
    ) -> Callable[..., argparse.Action]:
        parents = [storage_parser] if with_storage_options else []
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_option = add_command("publish-frames", _publish_frames)
    add_option(
        "--frames", required=True, help="folder of screenshot_<street>.png files"
    )
    add_option(
        "--model",
        help="ONNX detector that every executor can read; without it, bright patches are detected",
    )
    add_option(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="confidence that a box must exceed",
    )
    add_option("--every", help=_EVERY_HELP)

    add_option = add_command("poll-weather", _poll_weather)
    add_option("--sites", required=True, help="Parquet table of sites")
    add_option(
        "--url-template",
        required=True,
        help="URL with {lat} and {lon}; use @FILE if it holds a key",
    )
    add_option("--parallel-calls", type=int, default=8)
    add_option("--every", help=_EVERY_HELP)

    add_option = add_command("stream", _stream)
    add_option(
        "--streams",
        nargs="+",
        choices=STREAMS,
        default=["live-traffic", "live-weather"],
    )
    add_option("--every", help=_EVERY_HELP)

    add_option = add_command("daily", _daily)
    add_option("--day", required=True, type=date.fromisoformat)
    add_option(
        "--protect",
        action="store_true",
        help="fail rather than lose readings that the topic has forgotten",
    )
    add_option(
        "--received-since",
        type=datetime.fromisoformat,
        help="leave out the messages that arrived earlier",
    )

    add_option = add_command("run-day", _run_day)
    add_option("--day", required=True, type=date.fromisoformat)
    for table in ("sites", "detections", "responses"):
        add_option(f"--{table}", required=True, help=f"Parquet table of {table}")
    add_option("--output", required=True, help="new folder for the panels")
    add_option(
        "--as-of", type=datetime.fromisoformat, help="without it, the end of the day"
    )
    add_option("--street")

    add_command("tables", _tables)
    add_command("rebuild", _rebuild)

    add_option = add_command("compact", _compact)
    add_option("--feed", required=True, choices=FEEDS)

    add_option = add_command("merge-streets", _merge_streets)
    add_option("--feed", required=True, choices=FEEDS)
    add_option(
        "--renames", required=True, help="Parquet table of old_street and new_street"
    )

    add_option = add_command("freshness", _freshness)
    add_option("--sites", required=True, help="Parquet table of sites")
    add_option(
        "--zone", required=True, help="time zone of the readings, such as Europe/Paris"
    )
    add_option(
        "--instant",
        type=_instant,
        help="in UTC unless it has an offset; without it, now",
    )
    add_option("--look-back", type=_minutes, default=LOOK_BACK, metavar="MINUTES")
    add_option("--street")
    add_option("--output", help=_OUTPUT_HELP)

    add_option = add_command("import-history", _import_history)
    add_option("--feed", required=True, choices=FEEDS)
    add_option("--readings", required=True)

    add_option = add_command("backfill", _backfill)
    add_option("--feed", required=True, choices=FEEDS)
    add_option(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first day that is not archived yet",
    )

    add_option = add_command("repair", _repair)
    add_option("--feed", required=True, choices=FEEDS)
    add_option(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="without them, the whole lake",
    )

    add_option = add_command("dashboard", _dashboard)
    add_option("--sites", required=True, help="Parquet table of sites")
    add_option("--output", required=True)
    add_option("--site", help="display name; without it, every site")
    add_option(
        "--as-of",
        type=_instant,
        help=f"a time, or '{_NOW}'; without it, the time of the newest traffic reading",
    )
    add_option(
        "--zone",
        help=f"time zone of the readings; needed for '{_NOW}' and for a time with an offset",
    )

    add_option = add_command("query", _query, with_storage_options=False)
    add_option("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s")
    add_option("--data", required=True)
    add_option("--output", help=_OUTPUT_HELP)
    for name, parse in _QUERY_PARAMETERS.items():
        add_option(
            _flag(name), type=parse, metavar="MINUTES" if parse is _minutes else None
        )
    return parser


def _flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query":
        if (
            unsupported_args := _get_query_arguments(args).keys()
            - inspect.signature(QUERIES[args.name]).parameters.keys()
        ):
            parser.error(
                f"{args.name} does not take {', '.join(map(_flag, sorted(unsupported_args)))}"
            )
    if args.command == "dashboard" and args.as_of and args.as_of.tzinfo:
        if not args.zone:
            parser.error("this --as-of needs --zone")
        args.as_of = local_time(args.zone, args.as_of)
    args.run(build_session(f"crosswind {args.command}"), args)
