"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree. A node whose layout and text repeat across pages
has low entropy-based importance and is treated as boilerplate; ``page_pruning`` removes such branches. Merging is
a plain aggregation by node, so even a skewed host with a third of all pages is spread across tasks. Each page is
joined only to the statistics of its own nodes, so no task holds a host's whole tree either. Each page is parsed
once, and its outline is materialized in a scratch table for reuse.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from shelfcast.llm.html_outline import Hint, Node, Outline, parse_outline
from shelfcast.llm.page_pruning import NodeStats, block_key, extract_main_blocks
from shelfcast.llm.workers import to_utf8_bytes
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

_NODE_SCHEMA = (
    "struct<node: long, style: long, blocks: array<struct<block: long, chars: int>>>"
)
_PAGE_STRUCTURE_SCHEMA = (
    f"content long, layout long, nodes array<{_NODE_SCHEMA}>, outline binary"
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MIN_PAGES = 3
# Versions of an article also share paragraphs, so a single block needs a higher boilerplate threshold than a node.
_FIXED_PAGES, _FIXED_SHARE = 10, 0.8
_NUM_SALTS = 32


def _extract_host() -> Column:
    return regexp_extract(
        lower(coalesce(col("url").cast("string"), lit(""))), _HOST_PATTERN, 1
    ).alias("host")


def _digest(keys: list[int]) -> int:
    return xxh3_64_intdigest(repr(keys).encode()) >> 1


def _layout_hash(nodes: list[Node]) -> int:
    """Hash a page's set of nodes. Pages with the same host and layout need the same node statistics."""
    return _digest(sorted(node.key for node in nodes))


def _shape(outline: Outline) -> tuple[int, int, list, bytes]:
    """Return a page's content hash (used for deduplication), layout hash, node records and serialized outline."""
    nodes, blocks = outline
    blocks_by_node = {node: {} for node in nodes}
    non_boilerplate = {None}
    for node, text in blocks:
        blocks_by_node[node][block_key(node, text)] = len(text)
    for node in nodes:
        if node.parent in non_boilerplate and node.hint not in (
            Hint.FURNITURE,
            Hint.LIKELY_FURNITURE,
        ):
            non_boilerplate.add(node)
    content_nodes = [
        node
        for node in nodes
        if node in non_boilerplate and node.chars > 2 * node.link_chars
    ] or nodes
    node_records = [
        (
            node.key,
            _digest([child.key for child in node.children]),
            list(blocks_by_node[node].items()),
        )
        for node in nodes
    ]
    return (
        _digest([key for node in content_nodes for key in blocks_by_node[node]]),
        _layout_hash(nodes),
        node_records,
        outline.to_bytes(),
    )


def _parse_page_structures(pages: DataFrame, class_words: bool) -> DataFrame:
    """Parse each page and return its ``page_id``, ``url``, ``host`` and the fields produced by ``_shape``."""
    ship_package(pages.sparkSession)
    structure_type = to_arrow_type(StructType.fromDDL(_PAGE_STRUCTURE_SCHEMA))

    @arrow_udf(_PAGE_STRUCTURE_SCHEMA)
    def parse_structures(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _shape(parse_outline(html.as_py().decode(), class_words))
                for html in htmls
            ],
            structure_type,
        )

    structures = pages.select(
        "page_id",
        "url",
        _extract_host(),
        parse_structures(to_utf8_bytes("html")).alias("shape"),
    )
    return materialize(
        structures.select("page_id", "url", "host", "shape.*"), "page-shapes"
    )


def _compute_node_stats(structures: DataFrame) -> DataFrame:
    deduplicated = (
        structures.where("host <> ''")
        .groupBy("host", "content")
        .agg(F.min("nodes").alias("nodes"))
    )
    structures = materialize(deduplicated, "shapes")
    host_page_counts = materialize(
        structures.groupBy("host").agg(F.count("*").alias("site")).where("site > 1"),
        "sites",
    )
    page_nodes = structures.join(host_page_counts, "host").select(
        "host", "site", inline("nodes")
    )
    node_keys = ("host", "site", "node")
    count = col("count")

    style_stats = (
        page_nodes.groupBy(*node_keys, "style")
        .count()
        .groupBy(*node_keys)
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("n_styles"),
            (F.sum(count * log(count)) / F.sum(count)).alias("style_reuse"),
        )
    )
    frequent_nodes = materialize(
        style_stats.where(f"pages >= least({_MIN_PAGES}, site)"), "styles"
    )
    block_counts = (
        page_nodes.select(*node_keys, inline("blocks"))
        .groupBy(*node_keys, "block")
        .agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
    )
    is_fixed = count >= greatest(lit(_FIXED_PAGES), _FIXED_SHARE * col("pages"))
    # Grouping by a subset of the join keys lets adaptive query execution split the blocks of a skewed node.
    content_stats = (
        block_counts.join(frequent_nodes, list(node_keys))
        .groupBy("host", "node")
        .agg(
            (F.sum(col("chars") * log(count)) / F.sum("chars")).alias("block_reuse"),
            sort_array(collect_list(when(is_fixed, col("block")))).alias(
                "fixed_blocks"
            ),
        )
    )
    return frequent_nodes.join(content_stats, ["host", "node"], "left").select(
        "host",
        "node",
        "n_styles",
        F.round(1 - col("style_reuse") / log("pages"), 6).alias("presentation"),
        F.round(1 - zeroifnull("block_reuse") / log("pages"), 6).alias("content"),
        coalesce("fixed_blocks", array()).alias("fixed_blocks"),
    )


def build_style_trees(pages: DataFrame, *, class_words: bool = True) -> DataFrame:
    """Compute node statistics across each host's pages: ``host``, ``node`` and the fields of ``NodeStats``.

    A node is included if it appears on at least three of the host's distinct pages (or on both, if there are only
    two), regardless of the host's total page count.
    """
    return _compute_node_stats(_parse_page_structures(pages, class_words))


def _build_layout_trees(structures: DataFrame, style_trees: DataFrame) -> DataFrame:
    """Collect the node statistics for each ``host`` and ``layout`` into a JSON ``tree`` column.

    All layouts of a host share its root node, so the join is salted by layout to avoid skew. Each node is replicated
    only to the salts that reference it.
    """
    layouts = (
        structures.where("host <> ''")
        .select("host", "layout", col("nodes.node").alias("nodes"))
        .distinct()
    )
    layout_nodes = layouts.selectExpr(
        "host", "layout", f"layout % {_NUM_SALTS} AS salt", "explode(nodes) AS node"
    )
    salted_stats = (
        layout_nodes.drop("layout")
        .distinct()
        .join(materialize(style_trees, "style-trees"), ["host", "node"])
    )
    layout_stats = layout_nodes.join(salted_stats, ["host", "node", "salt"])
    tree = to_json(collect_list(struct("node", *NodeStats._fields)))
    return layout_stats.groupBy("host", "layout").agg(tree.alias("tree"))


@lru_cache(maxsize=128)
def _parse_tree(encoded: str | None) -> dict[int, NodeStats]:
    return {node.pop("node"): NodeStats(**node) for node in json.loads(encoded or "[]")}


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.5,
    style_trees: DataFrame | None = None,
    *,
    class_words: bool = True,
) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``), removing boilerplate, ads and comments.

    Returns one row per input row, regardless of its id: ``page_id``, ``url``, and ``blocks`` in page order. Null or
    empty HTML yields no blocks. A page with no host, or the only page on its host, is pruned using its markup alone.
    Duplicate pages count once, so duplication never turns an article into boilerplate. Long pages are not truncated.
    Other columns are ignored regardless of name, and empty input gives empty output.

    Args:
        min_importance: Branches below this threshold are removed. Text with ``k`` variants across ``m`` pages has
            importance log k / log m.
        style_trees: Output of ``build_style_trees``. Computed from ``pages`` by default.
        class_words: Whether to use keywords like ``ad`` or ``comments`` in classes and ids as hints. Must match the
            setting used to build ``style_trees``.
    """
    structures = _parse_page_structures(pages, class_words)
    trees = materialize(
        _build_layout_trees(
            structures,
            _compute_node_stats(structures) if style_trees is None else style_trees,
        ),
        "layout-trees",
    )

    @arrow_udf("array<string>")
    def extract_blocks(outlines: pa.Array, encoded_trees: pa.Array) -> pa.Array:
        main_blocks = [
            extract_main_blocks(
                Outline.from_bytes(outline.as_py()),
                _parse_tree(tree.as_py()),
                min_importance,
            )
            for outline, tree in zip(outlines, encoded_trees)
        ]
        return pa.array(main_blocks, pa.list_(pa.string()))

    pages_with_trees = structures.join(trees, ["host", "layout"], "left")
    return pages_with_trees.select(
        "page_id", "url", extract_blocks("outline", "tree").alias("blocks")
    )
