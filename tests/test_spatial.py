import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, median

import pytest

from crosswind.analytics import spatial
from crosswind.operators import components
from crosswind.operators.neighbours import nearby_places, nearby_sites
from crosswind.plans import weather
from tests.builders import (
    NOON,
    make_df,
    table,
    traffic_row,
    make_traffic_df,
    make_weather_row,
    make_weather_df,
)
from tests.compare import collect_sorted_rows, run_sql, count_shuffled_rows


def distance_km(a, b):
    def to_unit_vector(site):
        lat = math.radians(site["lat"])
        lon = math.radians(site["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def find_pairs_within_radius(sites, radius_km):
    return sorted(
        (a["street"], b["street"])
        for a in sites
        for b in sites
        if a is not b and distance_km(a, b) <= radius_km
    )


def test_nearby_sites_matches_brute_force_search_worldwide(spark):
    rng = random.Random(5)
    coordinates = [
        (
            lat - rng.uniform(0, 0.04),
            (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
        )
        for lat, lon, lon_jitter in [
            (0.02, 0, 0.03),
            (-14, -120, 0.03),
            (60, 180, 0.05),
            (90, 0, 180),
        ]
        for _ in range(60)
    ]
    sites = [
        {"street": str(i), "lat": lat, "lon": lon}
        for i, (lat, lon) in enumerate(coordinates + coordinates[:9])
    ]
    assert collect_sorted_rows(
        nearby_sites(table(spark, "sites", sites), 1.5)
    ) == find_pairs_within_radius(sites, 1.5)


def test_connected_components_converges_quickly_on_chains_and_random_graphs(
    spark, monkeypatch
):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(500), 500)
    graphs = [
        [(node, node + 1) for node in range(500)],
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        *[
            [tuple(rng.sample(range(200), 2)) for _ in range(num_edges)]
            for num_edges in (60, 120, 400)
        ],
    ]
    expected = []
    for graph_id, edges in enumerate(graphs):
        component_by_node = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (graph_id, node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ]

    iterations = []
    original_only_stars = components._only_stars
    monkeypatch.setattr(
        components,
        "_only_stars",
        lambda df, graph: iterations.append(df) or original_only_stars(df, graph),
    )
    edge_rows = [
        {"g": graph_id, "node": max(edge), "root": min(edge)}
        for graph_id, edges in enumerate(graphs)
        for edge in edges
    ]
    components_df = components.connected_components(
        make_df(spark, dict.fromkeys(("g", "node", "root"), "int"), edge_rows), "g"
    )

    assert collect_sorted_rows(components_df) == sorted(expected)
    assert 1 < len(iterations) <= 12


def test_colocated_sites_are_not_joined_pairwise(spark):
    streets = [f"{i:04d}" for i in range(5001)]
    sites_df = table(
        spark,
        "sites",
        [{"street": street, "lat": 0.0, "lon": 0.0} for street in streets],
    )
    assert nearby_places(sites_df, 1).count() == 1

    congested_df = make_traffic_df(
        spark, [traffic_row(street=street, car=20) for street in streets]
    )
    assert set(
        collect_sorted_rows(
            spatial.find_congestion_zones(congested_df, sites_df),
            "zone_id",
            "zone_sites",
        )
    ) == {("0000", 5001)}

    weather_df = make_weather_df(
        spark,
        [
            make_weather_row(street=street, temperature=int(street))
            for street in streets
        ],
    )
    medians = dict(
        collect_sorted_rows(
            spatial.flag_temperature_outliers(weather_df, sites_df),
            "street",
            "neighbour_temperature",
        )
    )
    assert [
        medians[street] + 273.15 for street in ("0000", "2500", "5000")
    ] == pytest.approx([2500.5, 2500, 2499.5])


def test_outlier_detection_does_not_shuffle_readings_per_neighbour(spark):
    rng = random.Random(7)
    sites = [
        {"street": str(i), "lat": rng.uniform(-0.02, 0.02), "lon": rng.uniform(0, 0.02)}
        for i in range(80)
    ]
    hours = [NOON + timedelta(hours=hour) for hour in range(24)]
    reading_keys = [
        (site["street"], hour) for site in sites for hour in hours if rng.random() < 0.9
    ]
    kelvin_by_key = {key: 280 + rng.randrange(400) / 16 for key in reading_keys}
    readings = [
        make_weather_row(hour, street, temperature=value)
        for (street, hour), value in kelvin_by_key.items()
    ]
    neighbour_temps = defaultdict(list)
    for street, neighbour in find_pairs_within_radius(sites, 2):
        for hour in hours:
            if (neighbour, hour) in kelvin_by_key:
                neighbour_temps[street, hour].append(
                    kelvin_by_key[neighbour, hour] - 273.15
                )

    flagged_df = spatial.flag_temperature_outliers(
        make_weather_df(spark, readings), table(spark, "sites", sites)
    )

    expected = [
        (*key, len(neighbour_temps[key]), pytest.approx(median(neighbour_temps[key])))
        for key in sorted(kelvin_by_key)
    ]
    assert (
        collect_sorted_rows(
            flagged_df, "street", "hour_start", "neighbours", "neighbour_temperature"
        )
        == expected
    )
    assert 0 < count_shuffled_rows(flagged_df) < 4 * len(readings)


def test_imputation_matches_reference_implementation(spark, data_dir):
    sites = run_sql(
        "SELECT * FROM sites WHERE lat + lon IS NOT NULL", data_dir
    ).to_pylist()
    neighbours_by_street = defaultdict(list)
    for street, neighbour in find_pairs_within_radius(sites, 1.5):
        neighbours_by_street[street].append(neighbour)
    means_sql = """
        SELECT time_bucket(INTERVAL 6 HOUR, execution_time) AS period, street, avg(temperature) - 273.15 AS mean
        FROM weather_readings JOIN sites USING (street)
        WHERE lat + lon + temperature IS NOT NULL AND execution_time IS NOT NULL GROUP BY ALL
    """
    expected_by_period = defaultdict(dict)
    for row in run_sql(means_sql, data_dir).to_pylist():
        expected_by_period[row["period"]][row["street"]] = (row["mean"], 0)
    for filled in expected_by_period.values():
        for fill_round in range(1, len(sites)):
            neighbour_temps = {
                street: [filled[other][0] for other in neighbours if other in filled]
                for street, neighbours in neighbours_by_street.items()
                if street not in filled
            }
            filled.update(
                {
                    street: (fmean(values), fill_round)
                    for street, values in neighbour_temps.items()
                    if values
                }
            )

    actual = collect_sorted_rows(weather.weather_fill_from_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (site["street"], period) for site in sites for period in expected_by_period
    )
    for street, period, *value_and_round in actual:
        assert value_and_round == pytest.approx(
            expected_by_period[period].get(street, (None, None))
        )


def test_imputation_propagates_along_long_chain_of_sites(spark):
    sites_df = table(
        spark,
        "sites",
        [{"street": f"{i:02d}", "lat": i * 0.01, "lon": 0.0} for i in range(25)],
    )
    readings_df = make_weather_df(
        spark,
        [
            make_weather_row(street="00"),
            make_weather_row(NOON + timedelta(hours=6), "unlisted"),
        ],
    )
    imputed_df = spatial.impute_from_neighbours(readings_df, sites_df)
    assert collect_sorted_rows(imputed_df, "street", "fill_round") == [
        (f"{i:02d}", i) for i in range(25)
    ]
