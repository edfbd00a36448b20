import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from crosswind.operators import skew
from crosswind.operators.components import connected_components
from crosswind.sources import scratch
from tests.compare import collect_sorted_rows
from tests.sessions import settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


def max_partition_rows(df):
    return max(
        df.select(spark_partition_id())
        .toArrow()[0]
        .value_counts()
        .field("counts")
        .to_pylist()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("listed_keys", [1, skew.MAX_SPREAD_KEYS])
def test_salted_join_matches_regular_join(spark, monkeypatch, how, listed_keys):
    monkeypatch.setattr(skew, "MAX_SPREAD_KEYS", listed_keys)
    keys = (
        [(1, "a")] * 40
        + [(2, "a")] * 20
        + [(None, "a")] * 20
        + [(9, "a")] * 20
        + [(1, "b"), (3, None)]
    )
    skewed_df = spark.createDataFrame(
        [(*key, i % 7) for i, key in enumerate(keys)], "id int, kind string, size int"
    )
    lookup_rows = [
        (1, "a", "one"),
        (2, "a", "two"),
        (2, "a", "twice"),
        (None, "a", "none"),
        (1, "b", None),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "id long, kind string, fact string")

    actual_df = skew.spread_join(
        skewed_df, lookup_df, ["id", "kind"], how, rows_per_lane=5
    )

    expected_df = skewed_df.join(lookup_df, ["id", "kind"], how)
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("columns", [["key", "id"], ["key"]])
def test_salted_join_distributes_hot_key_across_partitions(spark, columns):
    key_col = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 90_000, 1, 40).withColumn("key", key_col).select(columns)
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, LARGE_TABLE_CONF):
        assert max_partition_rows(skewed_df.join(counts_df, "key")) > 30_000
        assert (
            max_partition_rows(
                skew.spread_join(skewed_df, counts_df, ["key"], rows_per_lane=1000)
            )
            < 9000
        )


def test_salted_join_rejects_right_join(spark):
    with pytest.raises(ValueError, match="right join"):
        skew.spread_join(spark.range(1), spark.range(1), ["id"], "right")


def test_salting_high_degree_nodes_preserves_components(spark):
    edges = (
        [(0, node, 5) for node in range(10, 200)]
        + [(0, 999, node) for node in range(300, 400)]
        + [(0, 5, 1)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "graph int, node long, root long"), "graph", 20
    )
    expected = [(node, 1) for node in [5, *range(10, 200)]] + [
        (node, 300) for node in [*range(301, 400), 999]
    ]
    assert collect_sorted_rows(components_df, "node", "root") == expected


def test_connected_components_keeps_only_final_iteration_on_disk(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    chain_df = spark.range(1, 20).selectExpr(
        "0 AS graph", "id AS node", "id - 1 AS root"
    )
    components_df = connected_components(chain_df, "graph")
    assert len(list(tmp_path.iterdir())) == 1
    assert collect_sorted_rows(components_df, "node", "root") == [
        (node, 0) for node in range(1, 20)
    ]
