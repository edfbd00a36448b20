"""Spatial reports across sites. Only listed sites with both coordinates are included.

Neighbour tables are materialized before joining so that Spark knows their size. The join then fans out the hourly
values across all tasks, rather than only the few that would hold the neighbour table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    map_from_entries,
    posexplode,
    regr_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crosswind.functions import clock
from crosswind.functions.statistics import correlation
from crosswind.functions.traffic import HIGH_DENSITY
from crosswind.functions.weather import kelvin_to_celsius
from crosswind.operators.components import connected_components
from crosswind.operators.neighbours import (
    assign_grid_cells,
    nearby_places,
    nearby_sites,
    site_places,
)
from crosswind.operators.readings import scores
from crosswind.operators.rollups import (
    aggregate_by_period,
    aggregate_by_slot,
    hourly_scores,
)
from crosswind.operators.sites import sites_with_coordinates
from crosswind.sources.scratch import materialize, materialize_all

_HOURS_PER_WEEK = 7 * 24
# District (grid cell) width in search radii. Wider districts replicate fewer sites but produce larger groups.
_DISTRICT_RADII = 6


def aggregate_traffic_by_grid_cell(
    traffic: DataFrame, sites: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate traffic per grid cell and period, weighting streets equally regardless of polling frequency."""
    site_cells = sites_with_coordinates(sites).select(
        "street",
        floor(col("lat") * cells_per_degree).cast("int").alias("grid_y"),
        floor(col("lon") * cells_per_degree).cast("int").alias("grid_x"),
    )
    period_stats = aggregate_by_period(
        scores(traffic),
        count("*").alias("rows"),
        avg("score").alias("mean"),
        F.max("score").alias("peak"),
    )
    return (
        period_stats.join(site_cells, "street")
        .groupBy("grid_y", "grid_x", "rollup_date", "part_of_day")
        .agg(
            count("*").alias("streets"),
            F.sum("rows").alias("observations"),
            avg("mean").alias("mean_score"),
            F.max("peak").alias("max_score"),
        )
    )


def _build_weekly_score_arrays(traffic: DataFrame, overlap: int) -> DataFrame:
    """Build an hourly ``scores`` array per street and ``week``, with ``overlap`` extra hours and nulls for gaps."""
    weeks = sequence(
        floor((col("hour") - overlap) / _HOURS_PER_WEEK),
        floor(col("hour") / _HOURS_PER_WEEK),
    )
    entry = struct(
        (col("hour") - col("week") * _HOURS_PER_WEEK).cast("int"), "mean_score"
    )
    grouped = (
        hourly_scores(traffic)
        .withColumn("week", explode(weeks))
        .groupBy("street", "week")
    )
    score_maps = grouped.agg(map_from_entries(collect_list(entry)).alias("known"))
    hours = sequence(lit(0), lit(_HOURS_PER_WEEK + overlap - 1))
    return score_maps.select(
        "street",
        "week",
        transform(hours, lambda hour: col("known")[hour]).alias("scores"),
    )


def compute_congestion_propagation(
    traffic: DataFrame,
    sites: DataFrame,
    radius_km: float = 1.0,
    max_lag: int = 2,
    min_hours: int = 24,
) -> DataFrame:
    """Correlate each site's hourly score with that of each neighbour, from 0 to ``max_lag`` hours later."""
    lags = range(max_lag + 1)
    weekly_scores, pairs = materialize_all(
        _build_weekly_score_arrays(traffic, max_lag), nearby_sites(sites, radius_km)
    )
    # Each pair's hours are exploded and partially aggregated in the join task, so only weekly rows are shuffled.
    paired_scores = (
        weekly_scores.join(pairs, "street")
        .join(weekly_scores.toDF("neighbour", "week", "theirs"), ["neighbour", "week"])
        .select(
            "street",
            "neighbour",
            "theirs",
            posexplode(F.slice("scores", 1, _HOURS_PER_WEEK)).alias("hour", "own"),
        )
        .withColumns({f"after_{lag}": col("theirs")[col("hour") + lag] for lag in lags})
    )
    correlations = paired_scores.groupBy("street", "neighbour").agg(
        array(*[regr_count("own", f"after_{lag}") for lag in lags]).alias("hours"),
        array(*[correlation("own", f"after_{lag}", min_hours) for lag in lags]).alias(
            "correlations"
        ),
    )
    return (
        pairs.join(correlations, ["street", "neighbour"], "left")
        .withColumn("lag_hours", explode(lit(list(lags))))
        .select(
            "street",
            "neighbour",
            "lag_hours",
            coalesce(get("hours", "lag_hours"), lit(0)).alias("hours"),
            get("correlations", "lag_hours").alias("correlation"),
        )
    )


def find_congestion_zones(
    traffic: DataFrame, sites: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Group each hour's congested sites into zones, defined as the connected components of their neighbour graph."""
    high_density = hourly_scores(traffic).filter(col("mean_score") >= HIGH_DENSITY)
    congested, nearby = materialize_all(
        high_density.join(site_places(sites), "street"), nearby_places(sites, radius_km)
    )

    # Congested sites at the same place always share a zone, so the smallest street id represents them as one node.
    nodes = congested.groupBy("hour", "place").agg(
        F.min("street").alias("node"), count("*").alias("sites")
    )
    neighbour_nodes = nodes.select(
        "hour", col("place").alias("near_place"), col("node").alias("root")
    )
    edges = nodes.join(nearby, "place").join(neighbour_nodes, ["hour", "near_place"])
    roots = connected_components(edges.filter(col("root") < col("node")), graph="hour")

    node_zones = nodes.join(roots, ["hour", "node"], "left").withColumn(
        "zone_id", coalesce("root", "node")
    )
    zone_sizes = node_zones.groupBy("hour", "zone_id").agg(
        F.sum("sites").alias("zone_sites")
    )
    return (
        congested.join(node_zones, ["hour", "place"])
        .join(zone_sizes, ["hour", "zone_id"])
        .select("hour_start", "street", "mean_score", "zone_id", "zone_sites")
    )


def _aggregate_site_temperatures(
    weather: DataFrame, sites: DataFrame, slot_seconds: int
) -> DataFrame:
    """Return each geolocated site's ``place`` and mean ``temperature`` per ``slot`` of ``slot_seconds`` seconds."""
    mean = kelvin_to_celsius(avg("temperature")).alias("temperature")
    slot_means = aggregate_by_slot(
        weather.filter(col("temperature").isNotNull()), slot_seconds, "slot", mean
    )
    return slot_means.join(site_places(sites), "street")


def flag_temperature_outliers(
    weather: DataFrame,
    sites: DataFrame,
    radius_km: float = 2.0,
    min_neighbours: int = 3,
    max_difference: float = 4.0,
) -> DataFrame:
    """Flag hours in which a site's temperature differs from its neighbours' median by more than ``max_difference``.

    Sites at the same place share a neighbourhood, each excluding its own value. This leave-one-out median needs only
    the neighbourhood's three middle values, because removing a value shifts the higher ones down by one position.
    """
    edges = nearby_places(sites, radius_km).join(
        assign_grid_cells(sites, _DISTRICT_RADII * radius_km), "place"
    )
    means, edges = materialize_all(
        _aggregate_site_temperatures(weather, sites, clock.HOUR), edges
    )
    neighbour_count = col("neighbours")
    site_temperature = col("temperature")

    def skip_own_value(column: str, next_column: str) -> Column:
        return when(col(column) < site_temperature, col(column)).otherwise(
            col(next_column)
        )

    lower = skip_own_value("low", "middle")
    upper = skip_own_value("middle", "high")
    median = when(neighbour_count % 2 == 1, lower).otherwise((lower + upper) / 2)
    return _with_median_candidates(means, edges).select(
        "street",
        clock.slot_start(clock.HOUR, "slot").alias("hour_start"),
        "temperature",
        "neighbours",
        median.alias("neighbour_temperature"),
        (
            (neighbour_count >= min_neighbours)
            & (F.abs(site_temperature - median) > max_difference)
        ).alias("suspect"),
    )


def _with_median_candidates(means: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the neighbour count and the neighbourhood's central values (``low``, ``middle``, ``high``) to each mean.

    Each mean is replicated once per district with a place in range (at most eight), regardless of its neighbour count.
    Each place then filters its neighbourhood from the district's sorted hourly values without another shuffle.
    """
    place_indices, neighbour_masks = _index_district_places(edges)
    with_day = means.withColumn("day", floor(col("slot") / 24))
    grouped = (
        with_day.join(place_indices, "place")
        .repartition("district", "day")
        .groupBy("district", "day", "slot")
    )
    hourly = grouped.agg(
        sort_array(collect_list(struct("temperature", "seat", "street"))).alias(
            "values"
        )
    )
    daily_masks = (
        with_day.select("place", "day").distinct().join(neighbour_masks, "place")
    )
    in_range = F.filter("values", lambda value: get("is_near", value["seat"]))
    neighbourhoods = hourly.join(daily_masks, ["district", "day"]).select(
        "slot", "own_seat", in_range.alias("pool")
    )

    low_index = greatest(floor(size("pool") / 2) - 1, lit(0)).cast("int")
    candidates = neighbourhoods.select(
        "slot",
        (size("pool") - 1).cast("bigint").alias("neighbours"),
        *[
            get("pool", low_index + i)["temperature"].alias(name)
            for i, name in enumerate(("low", "middle", "high"))
        ],
        F.filter("pool", lambda value: value["seat"] == col("own_seat")).alias("own"),
    )
    # With a plain inline, Spark would re-evaluate each neighbourhood filter just to check for an empty array.
    return (
        candidates.select("*", inline_outer("own"))
        .filter(col("street").isNotNull())
        .drop("own", "seat")
    )


def _index_district_places(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index the places in range of each district (``seat``) and build each place's neighbour mask (``is_near``)."""
    index = row_number().over(Window.partitionBy("district").orderBy("near_place")) - 1
    place_indices = materialize(
        edges.select("district", "near_place").distinct().withColumn("seat", index)
    )
    by_place = edges.join(place_indices, ["district", "near_place"]).groupBy(
        "district", "place"
    )
    own_index = F.max(when(col("near_place") == col("place"), col("seat")))
    adjacency = by_place.agg(
        own_index.alias("own_seat"), collect_list("seat").alias("near")
    )
    is_near = transform(
        sequence(lit(0), array_max("near")), lambda i: array_contains("near", i)
    )
    neighbour_masks = materialize(adjacency.withColumn("is_near", is_near).drop("near"))
    return place_indices.withColumnRenamed("near_place", "place"), neighbour_masks


def impute_from_neighbours(
    weather: DataFrame, sites: DataFrame, radius_km: float = 1.5
) -> DataFrame:
    """Impute missing temperatures per site and period by propagating outward from sites with measurements.

    Measured values have ``fill_round`` 0. In each later round, an unfilled site gets the mean of its filled neighbours.
    """
    measured, edges = materialize_all(
        _aggregate_site_temperatures(weather, sites, clock.PERIOD),
        nearby_places(sites, radius_km),
    )
    sources = measured.groupBy("slot", "place").agg(
        avg("temperature").alias("spread"), count("*").alias("sites")
    )
    imputed = _compute_fill_steps(sources, edges)

    # There are only four periods a day regardless of site count, so the list is small enough to send to every task.
    periods = measured.select(collect_set("slot")).scalar()
    site_periods = (
        site_places(sites)
        .withColumn("periods", periods)
        .withColumn("slot", explode("periods"))
    )
    return (
        site_periods.join(measured.drop("place"), ["street", "slot"], "left")
        .join(imputed, ["place", "slot"], "left")
        .select(
            "street",
            clock.slot_start(clock.PERIOD, "slot").alias("period_start"),
            coalesce("temperature", "spread").alias("temperature"),
            when(col("temperature").isNotNull(), 0)
            .otherwise(col("step"))
            .alias("fill_round"),
        )
    )


def _compute_fill_steps(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Use breadth-first search to find each place's imputed value (``spread``) and the ``step`` that fills it.

    Edges are undirected, so a frontier can only revisit itself or the previous frontier. Each step therefore
    anti-joins against the last two frontiers rather than the entire visited set.
    """
    frontiers: list[DataFrame] = []
    while not frontiers or not frontiers[-1].isEmpty():
        contributions = (frontiers[-1] if frontiers else sources).join(edges, "place")
        frontier = contributions.groupBy("slot", col("near_place").alias("place")).agg(
            (F.sum(col("spread") * col("sites")) / F.sum("sites")).alias("spread"),
            F.max("near_sites").alias("sites"),
        )
        for visited in frontiers[-2:]:
            frontier = frontier.join(visited, ["slot", "place"], "left_anti")
        frontiers.append(
            materialize(frontier.withColumn("step", lit(len(frontiers) + 1)))
        )
    return reduce(DataFrame.unionByName, frontiers)
