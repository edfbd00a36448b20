"""Test that sketch estimates stay within their stated error bounds."""

import math
from datetime import timedelta

import numpy as np
import pytest

from crosswind.plans import health, traffic, weather
from tests.awkward_city import write_tables
from tests.builders import NOON, numbered, traffic_row, make_weather_row
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: one street that far exceeds sketch capacity, plus many low-volume streets."""
    values = np.random.default_rng(0).lognormal(3, 1, 120_000)
    keys = [
        (NOON + timedelta(seconds=2 * i), "busy" if i % 9 else f"quiet_{i}")
        for i in range(len(values))
    ]
    tables = {
        "traffic_readings": numbered(
            traffic_row(*key, car=int(value * 50)) for key, value in zip(keys, values)
        ),
        "weather_readings": numbered(
            make_weather_row(*key, temperature=value)
            for key, value in zip(keys, values)
        ),
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(sql, data_dir):
    """Run a SQL query and return its rows keyed by the first two columns."""
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def assert_near_ranks(estimates, ranks, values, rank_error):
    def exact_quantile(rank):
        return values[min(max(math.ceil(rank * len(values)), 1), len(values)) - 1]

    assert estimates == sorted(estimates)
    for estimate, rank in zip(estimates, ranks, strict=True):
        assert (
            exact_quantile(rank - rank_error)
            <= estimate
            <= exact_quantile(rank + rank_error)
        )


def test_density_quantiles(spark, data_dir):
    expected = query_exact_results(
        "SELECT street, part_of_day, list(score ORDER BY score) FROM {scored_rows} GROUP BY ALL",
        data_dir,
    )
    actual = collect_sorted_rows(traffic.density_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    for street, part_of_day, observations, *estimates in actual:
        (values,) = expected[street, part_of_day]
        assert observations == len(values)
        assert_near_ranks(estimates, (0.5, 0.85, 0.95), values, 0.01)


def test_weekly_temperature_quantiles(spark, data_dir):
    sql = """
        SELECT street, date_trunc('week', rollup_date)::DATE, count(DISTINCT rollup_date), list(t ORDER BY t)
        FROM {weather_rows} WHERE t IS NOT NULL GROUP BY ALL
    """
    expected = query_exact_results(sql, data_dir)
    actual = collect_sorted_rows(weather.weekly_temperature_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    for street, week, observations, days, *estimates in actual:
        expected_days, values = expected[street, week]
        assert (observations, days) == (len(values), expected_days)
        assert_near_ranks(estimates, (0.05, 0.5, 0.95), values, 0.02)


def test_feed_cardinality(spark, data_dir):
    sql = """
        SELECT feed, coalesce(rollup_date::VARCHAR, 'all'), count(*), count(DISTINCT street),
               count(DISTINCT (street, execution_time))
        FROM (
            SELECT 'traffic' AS feed, * FROM {traffic_rows}
            UNION ALL BY NAME SELECT 'weather' AS feed, * FROM {weather_rows}
        )
        GROUP BY feed, ROLLUP (rollup_date)
    """
    expected = query_exact_results(sql, data_dir)
    actual = collect_sorted_rows(health.approx_feed_cardinality(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    for feed, period, row_count, *estimates in actual:
        assert row_count == expected[feed, period][0]
        assert estimates == pytest.approx(expected[feed, period][1:], rel=0.05, abs=2)
