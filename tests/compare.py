"""Helpers for comparing Spark results with expected rows and inspecting query plans."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from crosswind.plans.definitions import expand_shared_sql
from crosswind.sources.tables import TABLES


def run_sql(sql, data_dir, tables=TABLES):
    """Expand shared SQL fragments and run the query in DuckDB against the input tables in ``data_dir``."""
    sql = expand_shared_sql(sql)
    with duckdb.connect() as connection:
        for name in tables:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(sql))


def assert_same_table(df, expected):
    """Assert that column names, types and rows match, ignoring order.

    Doubles must agree to nine digits, and floats to about one unit in the last place (ULP).
    """
    actual = df.toArrow()
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        values, expected_values = (
            table[name].to_numpy(zero_copy_only=False) for table in (actual, expected)
        )
        nulls, expected_nulls = (
            np.asarray(table[name].is_null(), bool) for table in (actual, expected)
        )
        rtol = 1.2e-7 if actual[name].type == pa.float32() else 1e-9
        matches = (
            np.isclose(values, expected_values, rtol=rtol, atol=1e-9)
            if name in float_cols
            else values == expected_values
        )
        mismatches = np.flatnonzero((nulls != expected_nulls) | ~(matches | nulls))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first {actual.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory):
    """Return the set of Parquet files under a directory, searching recursively."""
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(df):
    """Return the physical plan as text. ``explain`` only prints it, and capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_in_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def get_operators_before_shuffle(df):
    """Return the names of the physical operators from the first scan up to the first shuffle."""
    operators = re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)
    return set(operators[: operators.index("Exchange")])
