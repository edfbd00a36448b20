from datetime import timedelta
from itertools import accumulate, pairwise

from crosswind.analytics import feed_health
from crosswind.analytics.feed_health import detect_feed_outages
from crosswind.functions.clock import DAY
from crosswind.operators.sequences import explode_gaps, timestamp_chunks
from tests.builders import NOON, traffic_row, make_traffic_df
from tests.compare import (
    get_physical_plan,
    collect_sorted_rows,
    get_operators_before_shuffle,
)
from tests.sessions import settings


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def test_gap_computation_avoids_buffering_scan_and_splits_skewed_partitions(spark):
    offsets = [*range(0, 3000, 3), DAY // 2 - 1, DAY // 2, 3 * DAY]
    gaps_df = explode_gaps(
        timestamp_chunks(
            make_traffic_df(
                spark, [traffic_row(after(offset)) for offset in offsets * 8]
            )
        )
    )
    assert get_operators_before_shuffle(gaps_df) <= {
        "Scan",
        "LocalTableScan",
        "Project",
    }

    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        skew_split_df = gaps_df.select("second", "gap_seconds")
        assert [gap for _, gap in collect_sorted_rows(skew_split_df)] == [
            later - earlier for earlier, later in pairwise(offsets)
        ]
        assert "skewed" in get_physical_plan(skew_split_df)


def test_outage_threshold_uses_per_street_polling_interval(spark):
    offsets_by_street = {
        "fast": [0, 0, 10, 20, 621],
        "slow": [0, 1000, 2000, 5000, 8001],
        "single": [0, 0],
    }
    rows = [
        traffic_row(after(offset), street)
        for street, offsets in offsets_by_street.items()
        for offset in offsets
    ]
    assert collect_sorted_rows(
        detect_feed_outages({"traffic": make_traffic_df(spark, rows)})
    ) == [
        ("traffic", "fast", after(20), after(621), 601, 10),
        ("traffic", "slow", after(5000), after(8001), 3001, 1000),
    ]


def test_median_gap_is_exact_without_full_histogram(spark, monkeypatch):
    histogram_sizes = []
    original_with_percentiles = feed_health.with_percentiles

    def spy_with_percentiles(counts_df, *args):
        histogram_sizes.append(counts_df.count())
        return original_with_percentiles(counts_df, *args)

    monkeypatch.setattr(feed_health, "with_percentiles", spy_with_percentiles)
    rows = [traffic_row(after(offset)) for offset in accumulate([*range(1000), 1501])]
    outages_df = detect_feed_outages({"traffic": make_traffic_df(spark, rows)})
    assert collect_sorted_rows(outages_df, "gap_seconds", "usual_seconds") == [
        (1501, 500)
    ]
    assert max(histogram_sizes) < 100
