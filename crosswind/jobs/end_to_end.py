"""Run the full pipeline for one day: sensor logs, topics, batch and streaming layers, and the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame

from crosswind.jobs.daily import run_daily
from crosswind.jobs.dashboard import refresh_dashboard
from crosswind.jobs.producers import publish_detections, publish_weather
from crosswind.parallel import run_concurrently
from crosswind.sources.topics import Topic
from crosswind.sources.warehouse import Warehouse
from crosswind.streaming.live import run_streams


def run_day(
    sites: DataFrame,
    detections: DataFrame,
    responses: DataFrame,
    topics: Mapping[str, Topic],
    day: date,
    warehouse: Warehouse,
    output: str,
    as_of: datetime | None = None,
    street: str | None = None,
) -> DataFrame:
    """Publish a day's complete logs, run both layers, write the panels to a new folder and return their summary.

    ``as_of`` defaults to the end of the day. Publishing a day's logs to a folder topic is idempotent, so after a
    failure at any stage the job can be rerun with a different ``output``.
    """
    publish_tasks = [
        partial(
            publish_detections, detections, topics["traffic"], label=f"logs of {day}"
        ),
        partial(publish_weather, responses, topics["weather"], label=f"logs of {day}"),
    ]
    run_concurrently(warehouse.spark, publish_tasks)
    run_concurrently(
        warehouse.spark,
        [
            partial(run_streams, topics, warehouse),
            partial(run_daily, topics, day, warehouse),
        ],
    )
    as_of = as_of or datetime.combine(day + timedelta(days=1), time.min)
    return refresh_dashboard(sites, warehouse, output, as_of=as_of, street=street)
