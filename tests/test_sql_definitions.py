"""Test that each query with a SQL definition matches it, with no cross joins or Python UDFs in any of its plans."""

import re

import pytest

from crosswind.cli import QUERIES
from crosswind.plans.definitions import list_sql_queries, load_sql_definition
from tests.compare import assert_same_table, get_physical_plan, run_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(spark, data_dir, written_plans, name):
    expected = run_sql(load_sql_definition(name), data_dir)
    assert expected.num_rows > 0
    result_df = QUERIES[name](spark, data_dir)
    for plan in (*written_plans, get_physical_plan(result_df)):
        assert not re.search(
            r"CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
        )
    assert_same_table(result_df, expected)
