"""Audit the overlap between corpus filters: removals under every filter order, and each filter's Shapley value.

Texts are scanned once to compute a bitmask of the filters each document fails. Documents are then counted by part
and bitmask, leaving at most ``2 ** n`` rows per part regardless of its size. These counts determine the metrics
for every edge of the subset lattice. A filter's Shapley value weights the removals on its edges by the number of
orders passing through them, and the per-step metrics for each order are looked up from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)

from shelfcast.llm.filter_lattice import enumerate_paths, weighted_edges
from shelfcast.operators.joins import join_aggregate
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_df

# Bounds the broadcast size: eight filters produce 1,024 edges and 322,560 steps.
MAX_FILTERS = 8


class CorpusFilter(Enum):
    """A corpus-level filter that cannot be expressed as a row-level predicate."""

    LATER_COPY = auto()
    """Fails a document if one with a smaller id has the same text, even if that document is itself removed."""


def standard_filters() -> dict[str, Column | CorpusFilter]:
    """Return the failure conditions for five common filters.

    A: fewer than 50 words. B: fewer than 65% of words are distinct. C: more than 5% of characters are uppercase A-Z.
    D: contains any of ``#$%&*|``. E: duplicates a document with a smaller id. Words are split on ASCII whitespace,
    and null text is treated as empty.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct = (
        size(column).cast("long") for column in (words, array_distinct(words))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * n_uppercase > 5 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": CorpusFilter.LATER_COPY,
    }


def _flag_duplicates(flags_df: DataFrame, duplicate_mask: int) -> DataFrame:
    """Set ``duplicate_mask`` on all but the smallest id of each text. The join key is digest and id to avoid skew."""
    canonical_df = flags_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(0).alias("copy_bits")
    )
    joined_df = join_aggregate(
        flags_df, canonical_df, ["digest", "doc_id"], match_nulls=True
    )
    return joined_df.withColumn(
        "fails", col("fails") + coalesce("copy_bits", lit(duplicate_mask))
    )


def count_failures(
    documents: DataFrame,
    filters: Mapping[str, Column | CorpusFilter],
    labels: DataFrame | None = None,
    part: str = "source",
) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, by ``part`` and failure bitmask (``fails``)."""
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    filters_by_bit = {
        1 << index: condition for index, condition in enumerate(filters.values())
    }
    duplicate_mask = sum(
        bit
        for bit, condition in filters_by_bit.items()
        if condition is CorpusFilter.LATER_COPY
    )
    row_flags = (
        when(condition, bit).otherwise(0)
        for bit, condition in filters_by_bit.items()
        if not bit & duplicate_mask
    )
    flags_df = documents.select(
        col("doc_id").cast("long"),
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        sum(row_flags, lit(0)).alias("fails"),
        unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256)).alias("digest"),
    )
    if duplicate_mask:
        flags_df = _flag_duplicates(materialize(flags_df, "verdicts"), duplicate_mask)
    if labels is None:
        flags_df = flags_df.withColumns({"good": lit(False), "toxic": lit(False)})
    else:
        label_aggs = expr("bool_or(quality = 1) AS good"), expr(
            "bool_or(toxic = 1) AS toxic"
        )
        flags_df = join_aggregate(
            flags_df, labels.groupBy("doc_id").agg(*label_aggs), ["doc_id"]
        )
    return flags_df.groupBy("part", "fails").agg(
        count("*").alias("documents"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )


def audit_edges(failure_counts: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Aggregate ``count_failures`` output into one row per part and lattice edge.

    An edge applies ``filter`` after the filters in the bitmask ``before``. ``orders`` is the number of filter orders
    that include the edge. See ``audit_filters`` for the other columns.
    """
    edges_sql = ", ".join(
        f"struct({edge.before}, {edge.number}, {edge.orders}L)"
        for edge in weighted_edges(len(filter_names))
    )
    exploded_df = failure_counts.selectExpr(
        "*", f"inline(array({edges_sql})) AS (before, number, orders)"
    )
    bit = expr("shiftleft(1, number)")
    passes_prior = col("fails").bitwiseAND(col("before")) == 0
    fails_current = col("fails").bitwiseAND(bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    metrics_df = exploded_df.groupBy("part", "before", "number", "orders").agg(
        sum_if("documents", passes_prior & ~fails_current).alias("kept"),
        sum_if("documents", passes_prior & fails_current).alias("removed"),
        sum_if("documents", ~passes_prior & fails_current).alias("redundant"),
        sum_if("documents", col("fails") == bit).alias("unique_fails"),
        sum_if("good", passes_prior & fails_current).alias("good_lost"),
        sum_if("toxic", passes_prior & fails_current).alias("toxic_lost"),
    )
    shapley = F.sum(col("orders") * col("removed")).over(
        Window.partitionBy("part", "number")
    )
    return metrics_df.withColumns(
        {"filter": lit(list(filter_names))[col("number")], "shapley": shapley}
    ).drop("number")


def filter_overlaps(edges: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Compute pairwise overlap per ``part``, ``filter`` and ``other`` filter from ``audit_edges`` output.

    ``fail_both`` counts the documents that fail both filters. ``interaction`` is the filter's mean removals when run
    before the other minus its mean removals when run after; it is lower when a third filter fails the same documents.
    ``is_covered`` is true if every document failing the filter also fails the other, so the filter can be dropped.
    A single filter or empty input produces empty output.
    """
    pairs = edges.select(
        "*", posexplode(lit(list(filter_names))).alias("number", "other")
    ).filter("filter <> other")
    after_other = "bit_get(before, number) = 1"

    def mean_removed_sql(condition: str) -> str:
        return f"sum(orders * removed) FILTER (WHERE {condition}) / sum(orders) FILTER (WHERE {condition})"

    after_other_only = "FILTER (WHERE before = shiftleft(1, number))"
    return pairs.groupBy("part", "filter", "other").agg(
        expr(f"max(redundant) {after_other_only} AS fail_both"),
        expr(
            f"{mean_removed_sql(f'NOT {after_other}')} - {mean_removed_sql(after_other)} AS interaction"
        ),
        expr(f"max(removed) {after_other_only} = 0 AS is_covered"),
    )


def audit_filters(
    documents: DataFrame,
    labels: DataFrame | None = None,
    filters: Mapping[str, Column | CorpusFilter] | None = None,
    part: str = "source",
    separator: str = "",
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and one-based ``step`` (with its ``filter``), including zeros.

    Counts are over the part's documents: ``kept`` (remaining after the step), ``removed`` (dropped by the step),
    ``redundant`` (failing this filter but already removed), ``unique_fails`` (failing only this filter), and
    ``good_lost`` and ``toxic_lost`` (among those removed). ``shapley`` is the filter's removals summed over all
    orders; divide by the number of orders to get its Shapley value.

    Texts are never truncated, and null text is treated as empty. A null part becomes ``''``, and a condition that
    evaluates to null passes. Every row is counted, including duplicates. Among identical texts, all rows with the
    smallest id pass, and null ids sort last. Other columns are ignored regardless of name, and empty input produces
    empty output.

    Args:
        labels: ``doc_id``, ``quality`` and ``toxic``. A document is good or toxic if any corresponding label is 1.
        filters: Mapping of filter name to failure condition. Defaults to ``standard_filters``.
        part: Column to group the audit by.
        separator: Delimiter between filter names in ``filter_order``.
    """
    filters = standard_filters() if filters is None else filters
    filter_names = list(filters)
    edges = audit_edges(count_failures(documents, filters, labels, part), filter_names)
    steps = (
        (
            separator.join(filter_names[edge.number] for edge in path),
            step,
            edge.before,
            filter_names[edge.number],
        )
        for path in enumerate_paths(weighted_edges(len(filter_names)))
        for step, edge in enumerate(path, start=1)
    )
    steps = create_small_df(
        documents.sparkSession,
        steps,
        "filter_order string, step int, before int, filter string",
    )
    return edges.join(broadcast(steps), ["before", "filter"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
        "filter",
    )


def find_cheapest_orders(
    audit_df: DataFrame, costs: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``highest_cost`` per ``part``.

    Takes the output of ``audit_filters``. Every order keeps the same documents, but each filter only evaluates those
    that passed the earlier ones. Ties are broken by order name. Empty input produces empty output.

    Args:
        costs: Mapping of filter name to cost per document, to six decimal places. Unlisted filters cost 1.
    """
    unit_cost = lit(1.0)
    for name, cost in (costs or {}).items():
        unit_cost = when(col("filter") == name, cost).otherwise(unit_cost)
    # Decimal sums are exact, so ties do not depend on row order.
    step_cost = (col("kept") + col("removed")) * unit_cost.cast("decimal(17, 6)")
    order_costs = audit_df.groupBy("part", "filter_order").agg(
        F.sum(step_cost).alias("cost")
    )
    return order_costs.groupBy("part").agg(
        F.min(struct("cost", "filter_order"))["filter_order"].alias("filter_order"),
        F.min("cost").cast("double").alias("cost"),
        F.max("cost").cast("double").alias("highest_cost"),
    )


# Brute-force DuckDB SQL equivalent of the standard filter audit, which evaluates every order on every document.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1, 'E', '')
        ) AS failed,
        EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND quality = 1) AS good,
        EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND labels.toxic = 1) AS harmful
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INT AS step,
        filter_order[step] AS "filter"
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *,
        coalesce(list_min([strpos(filter_order, x) FOR x IN string_split(failed, '') IF x <> '']), 6) AS removed_at
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, "filter",
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(failed, "filter")) AS redundant,
        count(*) FILTER (failed = "filter") AS unique_fails,
        count(*) FILTER (removed_at = step AND good) AS good_lost,
        count(*) FILTER (removed_at = step AND harmful) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley FROM counted
"""
