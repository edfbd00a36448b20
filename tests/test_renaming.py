from datetime import timedelta

from crosswind.jobs import maintenance
from crosswind.jobs.renaming import merge_streets
from tests.builders import NOON, traffic_row, make_traffic_df
from tests.compare import collect_sorted_rows, count_shuffled_rows


def test_merge_streets_does_not_shuffle_unaffected_streets(
    spark, warehouse, monkeypatch
):
    unaffected_rows = [
        traffic_row(NOON + timedelta(seconds=second), "other") for second in range(1000)
    ]
    readings_df = make_traffic_df(
        spark, [traffic_row(car=1), traffic_row(street="A", car=3), *unaffected_rows]
    )
    for load in (
        maintenance.import_history,
        maintenance.load_live_table,
        maintenance.load_rollup_table,
    ):
        load(readings_df, "traffic", warehouse)
    shuffled_row_counts = []
    original_write = type(readings_df).write

    def write_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_write.fget(df)

    monkeypatch.setattr(type(readings_df), "write", property(write_spy))
    merge_streets(
        spark.createDataFrame([("A", "a")], "old_street string, new_street string"),
        "traffic",
        warehouse,
    )

    assert 0 < sum(shuffled_row_counts) < len(unaffected_rows) / 10
    live_table = warehouse.live("traffic")
    assert collect_sorted_rows(
        live_table.versions().groupBy("street", "car").count()
    ) == [("a", 3, 1), ("other", 0, 1000)]
    assert collect_sorted_rows(
        warehouse.lake("traffic").read().groupBy("street").count()
    ) == [("a", 2), ("other", 1000)]
    assert collect_sorted_rows(
        warehouse.rollup("traffic").read(), "street", "car_per_observation"
    ) == [("a", 2), ("other", 0)]
