"""Refresh the data for the dashboard's six panels."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crosswind.jobs import summaries
from crosswind.operators import panels
from crosswind.operators.readings import filter_by_street
from crosswind.operators.sites import filter_by_display_name
from crosswind.parallel import run_concurrently
from crosswind.sources.warehouse import Warehouse

MAX_LISTED_STREETS = 1000


def refresh_dashboard(
    sites: DataFrame,
    warehouse: Warehouse,
    output: str,
    display_name: str | None = None,
    as_of: datetime | None = None,
    street: str | None = None,
) -> DataFrame:
    """Write each panel to ``output/<panel>``, which must not exist yet, and return one summary row per site.

    ``display_name`` and ``street`` filter every panel except the street comparison, which always covers all streets.
    ``as_of`` is the end of the ten-minute lookback window and defaults to the latest live traffic timestamp across all
    streets. Live table reads are limited to the days in that window and those changed since the last refresh.
    """
    spark = warehouse.spark
    selected_sites = filter_by_street(
        filter_by_display_name(sites, display_name), street
    )
    site_filter = (
        (lambda df: df)
        if display_name is None and street is None
        else _build_site_filter(selected_sites)
    )

    statistics, latest_weather = run_concurrently(
        spark,
        [
            partial(summaries.vehicle_statistics, warehouse),
            partial(summaries.newest_weather, warehouse),
        ],
    )
    as_of = as_of or statistics.agg(F.max("last_time")).first()[0]
    live_traffic = warehouse.live("traffic").read(
        since=(as_of - panels.LOOK_BACK).date() if as_of else None
    )
    panel_dfs = {
        "current_weather": panels.weather_cards(site_filter(latest_weather)),
        "recent_traffic": site_filter(
            panels.vehicle_counts(panels.filter_recent(live_traffic, as_of))
        ),
        "vehicle_mix": panels.vehicle_mix(site_filter(statistics)),
        "street_comparison": panels.street_comparison(statistics),
        "weather_trend": panels.rollup_trend(
            site_filter(warehouse.rollup("weather").read()), "weather"
        ),
        "traffic_trend": panels.rollup_trend(
            site_filter(warehouse.rollup("traffic").read()), "traffic"
        ),
    }

    def write_panel(name: str) -> tuple[str, DataFrame]:
        panel_dfs[name].write.parquet(f"{output}/{name}")
        return name, spark.read.schema(panel_dfs[name].schema).parquet(
            f"{output}/{name}"
        )

    return _summarize(
        selected_sites,
        dict(
            run_concurrently(spark, [partial(write_panel, name) for name in panel_dfs])
        ),
    )


def _build_site_filter(sites: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a street filter: ``isin`` for predicate pushdown on the usual short list, or a semi join for a long one."""
    streets = [
        street
        for (street,) in sites.select("street").limit(MAX_LISTED_STREETS + 1).collect()
    ]
    if len(streets) > MAX_LISTED_STREETS:
        return lambda df: df.join(sites, "street", "left_semi")
    return lambda df: df.filter(col("street").isin(streets))


def _summarize(sites: DataFrame, panel_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one metric per panel for each site, so that empty panels are easy to spot."""

    def count_by_street(panel: str, column: str) -> DataFrame:
        return panel_dfs[panel].groupBy("street").agg(count("*").alias(column))

    metrics = [
        panel_dfs["current_weather"].select(
            "street", "execution_time", "exact_temperature"
        ),
        count_by_street("recent_traffic", "recent_rows"),
        panel_dfs["vehicle_mix"]
        .groupBy("street")
        .agg(F.sum("total").alias("vehicle_total")),
        panel_dfs["street_comparison"].select(
            "street", col("avg_car").alias("mean_car")
        ),
        count_by_street("weather_trend", "weather_periods"),
        count_by_street("traffic_trend", "traffic_periods"),
    ]
    summary = reduce(
        lambda acc, metric: acc.join(metric, "street", "left"), metrics, sites
    )
    count_columns = [
        "recent_rows",
        "vehicle_total",
        "weather_periods",
        "traffic_periods",
    ]
    column_renames = {
        "execution_time": "weather_time",
        "exact_temperature": "temperature",
    }
    return summary.withColumnsRenamed(column_renames).fillna(0, count_columns)
