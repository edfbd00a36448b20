"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, where elements with the same path share a node. A node with the same
layout and text on every page is boilerplate; one whose children or text vary is content. Both kinds of variation are
measured by entropy.

The tree is a table of nodes built with partial aggregation, so no host has to fit in a single task. A pruning mask is
computed once per distinct page layout and joined back to the pages. Salted joins handle skew from large sites and
common layouts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosswind.llm import tables
from crosswind.llm.batches import split_text_batches
from crosswind.llm.style_nodes import PageTree, ScoredNode, distinct_blocks, parse_page
from crosswind.operators.skew import spread_join

# Each additional style of a node multiplies its content weight by this factor; the remaining weight goes to presentation.
ATTENUATION = 0.9
# Added to a site's page count when normalizing entropy, so that two pages are not enough to infer a template.
PRIOR_PAGES = 3

_STRUCTURE_COLUMNS = ["parent", "twin", "role", "furniture"]
_SIZE_COLUMNS = ["chars", "link_chars", "branch_chars", "branch_blocks"]
_PARSED_PAGE_SCHEMA = """
    nodes array<struct<node: bigint, parent: int, twin: int, role: string, furniture: boolean, style: bigint,
                       chars: int, link_chars: int, branch_chars: int, branch_blocks: int>>,
    blocks array<struct<place: int, text: string>>,
    contents array<struct<node: bigint, content: bigint, size: int>>
"""


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(
        lower(
            regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
        ),
        lit(""),
    )


def parse_pages(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Parse each page into its ``site`` key, ``nodes``, text ``blocks``, distinct ``contents`` and ``layout`` hash."""
    html = col("html").cast("string")
    site = xxhash64(coalesce(extract_host(col("url").cast("string")), html))
    keyed_pages = pages.select("page_id", "url", site.alias("site"), html.alias("text"))
    parsed_schema = StructType.fromDDL(_PARSED_PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)

    def build_page_record(text: str | None, site_key: int) -> dict[str, list]:
        nodes, blocks = parse_page(text or "", site_key, trust_markup)
        return {
            "nodes": list(map(vars, nodes)),
            "blocks": blocks,
            "contents": distinct_blocks(nodes, blocks),
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            records = map(
                build_page_record, batch["text"].to_pylist(), batch["site"].to_pylist()
            )
            metadata = batch.drop_columns("text")
            parsed_batch = pa.RecordBatch.from_pylist(list(records), arrow_schema)
            yield pa.record_batch(
                metadata.columns + parsed_batch.columns,
                metadata.column_names + parsed_batch.column_names,
            )

    parsed_pages = keyed_pages.mapInArrow(
        parse_batches, StructType([*keyed_pages.drop("text").schema, *parsed_schema])
    )
    return parsed_pages.withColumn(
        "layout",
        xxhash64("nodes.node", *(f"nodes.{name}" for name in _STRUCTURE_COLUMNS)),
    )


def build_site_style_tree(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per site and node with its ``presentation`` and ``content`` importance (0 to 1) and mean sizes.

    Presentation importance is the entropy of the node's styles (its child sequences). Content importance is one minus
    the mean entropy of its blocks across the site's pages, normalized by that of the node with the most distinct text.
    A site containing only duplicates of one page is therefore scored like that page alone.
    """
    nodes = parsed_pages.select("site", inline("nodes"))
    style_stats = nodes.groupBy("site", "node", "style").agg(
        count("*").alias("n"), *(F.sum(name).alias(name) for name in _SIZE_COLUMNS)
    )
    page_count = F.sum("n")
    entropy = 1 - coalesce(
        try_divide(F.sum(col("n") * log("n")), page_count * log(page_count)), lit(0.0)
    )
    presentation_stats = style_stats.groupBy("site", "node").agg(
        page_count.alias("pages"),
        ((1 - F.pow(lit(ATTENUATION), count("*"))) * entropy).alias("presentation"),
        *((F.sum(name) / page_count).alias(name) for name in _SIZE_COLUMNS),
    )

    blocks = parsed_pages.select(inline("contents"))
    block_counts = blocks.groupBy("node", "content").agg(
        count("*").alias("n"), F.max("size").alias("size")
    )
    content_stats = block_counts.groupBy("node").agg(
        avg(log("n")).alias("spread"), F.sum("size").alias("distinct_size")
    )
    tree = tables.materialize_table(
        presentation_stats.join(content_stats, "node", "left")
    )

    main_node_entropy = F.max(struct("distinct_size", "spread"))["spread"]
    site_stats = tree.groupBy("site").agg(
        log(F.max("pages") + PRIOR_PAGES).alias("widest"),
        main_node_entropy.alias("main_spread"),
    )
    content_importance = try_divide(
        col("widest") - col("spread"), col("widest") - col("main_spread")
    )
    scored_nodes = spread_join(tree, site_stats, ["site"]).withColumn(
        "content", least(content_importance, lit(1.0))
    )
    return scored_nodes.select(
        "site", "node", "pages", "presentation", "content", *_SIZE_COLUMNS
    )


def _compute_pruning_masks(
    parsed_pages: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return a boolean mask (``kept``) for each layout, marking the nodes whose text is retained."""

    @arrow_udf("array<boolean>")
    def compute_masks(layouts: pa.Array) -> pa.Array:
        page_trees = (
            PageTree([ScoredNode(**node) for node in layout.as_py()], threshold)
            for layout in layouts
        )
        return pa.array(
            [page_tree.kept() for page_tree in page_trees], pa.list_(pa.bool_())
        )

    exploded_nodes = parsed_pages.select(
        "layout", posexplode("nodes").alias("place", "one")
    )
    layout_nodes = exploded_nodes.select(
        "layout", "place", "one.node", *(f"one.{name}" for name in _STRUCTURE_COLUMNS)
    ).distinct()
    indexed_node = struct("place", struct(*ScoredNode._fields).alias("rated"))
    layouts = (
        layout_nodes.join(tree, "node")
        .groupBy("layout")
        .agg(sort_array(collect_list(indexed_node)).alias("nodes"))
    )
    return layouts.select("layout", compute_masks("nodes.rated").alias("kept"))


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.6,
    trust_markup: bool = True,
    pages_per_lane: int = 20_000,
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the ``html`` blocks whose importance reaches ``threshold``, one per line.

    With ``trust_markup``, nodes whose tag or class marks them as boilerplate (menus, ads, comments, etc.) get zero
    importance. Entropy alone cannot detect these when their text varies or the site has few pages.

    Each input row produces one output row, including duplicates. Null pages and pages without main text produce an
    empty string. A page whose URL has no host is treated as its own site. Other columns are ignored. ``pages_per_lane``
    is the approximate number of same-layout pages pruned per task and does not affect results.
    """
    parsed_pages = tables.materialize_table(parse_pages(pages, trust_markup))
    pruning_masks = tables.materialize_table(
        _compute_pruning_masks(
            parsed_pages, build_site_style_tree(parsed_pages), threshold
        )
    )
    content_blocks = F.filter("blocks", lambda block: col("kept")[block["place"]])
    page_blocks = parsed_pages.select("page_id", "url", "layout", "blocks")
    pages_with_masks = spread_join(
        page_blocks, pruning_masks, ["layout"], rows_per_lane=pages_per_lane
    )
    return pages_with_masks.select(
        "page_id", "url", array_join(content_blocks["text"], "\n").alias("text")
    )
