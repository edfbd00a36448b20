"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no component has to fit in a single task, and each iteration shortens paths
by a factor rather than by one link. A large component's smallest node becomes a hot join key, so such keys are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from crosswind.operators.skew import ROWS_PER_SALT_BUCKET, spread_join
from crosswind.sources.scratch import iterate_until

_JoinFn = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(
    links: DataFrame, graph: str, links_per_task: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Map each linked ``node`` to the smallest node in its component (``root``). Roots get no row of their own.

    Each row of ``links`` connects ``node`` to a smaller ``root``. ``graph`` names the column that identifies
    independent graphs.
    """

    def contract(rows: DataFrame) -> DataFrame:
        # Skip hot key detection when all links fit in a single task.
        join_fn = (
            partial(spread_join, rows_per_lane=links_per_task)
            if rows.count() > links_per_task
            else _plain_join
        )
        return _small_star(_large_star(rows, graph, join_fn), graph, join_fn)

    return iterate_until(
        links.select(graph, "node", "root"),
        contract,
        until=partial(_only_stars, graph=graph),
    )


def _plain_join(
    rows: DataFrame, facts: DataFrame, on: list[str], how: str
) -> DataFrame:
    return rows.join(facts, on, how)


def _min_roots(links: DataFrame, graph: str, node_alias: str) -> DataFrame:
    return links.groupBy(graph, col("node").alias(node_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(links: DataFrame, graph: str, join_fn: _JoinFn) -> DataFrame:
    """Replace each link's root with that root's own smallest root, if it has one."""
    with_min_root = join_fn(
        links, _min_roots(links, graph, "root"), [graph, "root"], "left"
    )
    return with_min_root.select(graph, "node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, graph: str, join_fn: _JoinFn) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that one."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = join_fn(
        links, _min_roots(links, graph, "node"), [graph, "node"], "inner"
    )
    return with_min_root.select(
        graph, new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _only_stars(links: DataFrame, graph: str) -> bool:
    """Check for convergence: every node that has a root appears in exactly one link."""
    endpoints = links.select(
        graph, posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy(graph, "end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter((col("has_root") == 1) & (col("links") > 1)).isEmpty()
