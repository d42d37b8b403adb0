"""Distributed suffix array construction for a whole corpus, using the difference cover {1, 2} modulo 3 (DC3).

A text is a table of positions ``i`` and symbols ``s``. The triples at the sampled positions are sorted and ranked to
form a reduced text of two thirds the length. Its suffixes are ranked recursively, and the remaining suffixes are merged
in (Kärkkäinen, Sanders and Burkhardt, 2006). Every step runs in Spark. All sorts are range-partitioned and ranks
come from running sums, so partitions stay balanced even when many suffixes share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from shelfcast.session import run_concurrently
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

_TRIPLE_COLUMNS = ["a", "b", "c"]


def _partition_cumsum(
    names: list[str], partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = dict.fromkeys(names, 0)
    for batch in partition:
        for name in names:
            sums = totals[name] + np.cumsum(batch[name].to_numpy())
            totals[name], batch = sums[-1], batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(sums)
            )
        yield batch


def running_sums(
    rows: DataFrame, order_by: Sequence[str], keep_cols: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Return ``keep_cols`` plus an inclusive running sum of each named SQL expression, ordered by ``order_by``.

    Sums are computed within each range partition, so only one total per partition goes through the global window.
    """
    ship_package(rows.sparkSession)
    increments = rows.orderBy(*order_by).selectExpr(
        *keep_cols, *(f"bigint({sql}) AS {name}" for name, sql in sum_exprs.items())
    )
    local_sums = increments.mapInArrow(
        partial(_partition_cumsum, list(sum_exprs)), increments.schema.toNullable()
    )
    local_sums = materialize(
        local_sums.withColumn("task", spark_partition_id()), "counts"
    )
    offset_exprs = (
        f"sum(max({name})) OVER (ORDER BY task) - max({name}) AS {name}_before"
        for name in sum_exprs
    )
    offsets = local_sums.groupBy("task").agg(*map(expr, offset_exprs))
    total_exprs = (f"{name}_before + {name} AS {name}" for name in sum_exprs)
    return local_sums.join(offsets, "task").selectExpr(*keep_cols, *total_exprs)


def _pivot_to_cells(
    rows: DataFrame, value_col: str, offsets: Sequence[int]
) -> DataFrame:
    """Pivot to one row per ``cell``, with ``value_col`` at each position ``3 * cell + offset``, or 0 if missing."""
    exploded = rows.selectExpr(
        value_col, "i", "explode(sequence(greatest(i - 2, 0) DIV 3, i DIV 3)) AS cell"
    )
    pivot_exprs = (
        f"max(if(i = 3 * cell + {offset}, {value_col}, 0L)) AS {value_col}{offset}"
        for offset in offsets
    )
    return exploded.groupBy("cell").agg(*map(expr, pivot_exprs))


def _rank_sample_suffixes(cells: DataFrame, n: int, depth: int) -> DataFrame:
    """Compute the rank ``r`` of each suffix whose position is 1 or 2 modulo 3."""
    # Where needed, an empty sentinel suffix stops comparisons from crossing between the halves of the reduced text.
    sample = cells.selectExpr(
        "stack(2, 3 * cell + 1, s1, s2, s3, 3 * cell + 2, s2, s3, s4) AS (i, a, b, c)"
    )
    sample = sample.filter(f"i < {n} OR i = {n} AND i % 3 = 1")
    n_first_half = (n + 2) // 3
    if depth <= 3:
        return running_sums(
            sample.filter(f"i < {n}"), [*_TRIPLE_COLUMNS, "i"], ["i"], r="true"
        )
    triple_ranks = running_sums(
        sample.drop("i").distinct(), _TRIPLE_COLUMNS, _TRIPLE_COLUMNS, r="true"
    )
    ranked = sample.join(triple_ranks, _TRIPLE_COLUMNS)
    n_sampled = n_first_half + n // 3
    if triple_ranks.count() < n_sampled:
        reduced = ranked.selectExpr(
            f"i DIV 3 + if(i % 3 = 2, {n_first_half}, 0) AS i", "r AS s"
        )
        ranked = rank_suffixes(reduced, n_sampled, -(-depth // 3))
        ranked = ranked.selectExpr(
            f"if(i < {n_first_half}, 3 * i + 1, 3 * (i - {n_first_half}) + 2) AS i", "r"
        )
    return ranked.filter(f"i < {n}").selectExpr("i", f"r - {int(n % 3 == 1)} AS r")


def rank_suffixes(text: DataFrame, n: int, depth: int) -> DataFrame:
    """Compute a positive rank ``r`` for the suffix at each position ``i`` of a text of ``n`` positive symbols.

    Suffixes that differ within the first ``depth`` symbols are ranked lexicographically. Ties are ranked adjacently in
    arbitrary order, which limits the recursion to O(log ``depth``) levels regardless of the length of repeats.
    """
    cells = materialize(_pivot_to_cells(text, "s", range(5)), "cells")
    sample_ranks = _pivot_to_cells(
        _rank_sample_suffixes(cells, n, depth), "r", (1, 2, 4)
    )
    cells = materialize(
        cells.drop("s4").join(sample_ranks, "cell", "left").fillna(0), "ranked-cells"
    )

    def merge_with_residue(
        residue: int, non_sample_key: str, sample_key: str
    ) -> DataFrame:
        """Merge the suffixes at multiples of 3 with those at ``residue`` modulo 3.

        They are comparable because advancing both by one or two symbols lands on sampled positions.
        """
        stack_expr = f"stack(2, 3 * cell, {non_sample_key}, 0L, 3 * cell + {residue}, {sample_key}, r{residue}) AS (i, a, b, c, r)"
        suffixes = cells.selectExpr(stack_expr).filter(f"i < {n}")
        running_counts = running_sums(
            suffixes,
            [*_TRIPLE_COLUMNS, "i"],
            ["i", "r"],
            rest="i % 3 = 0",
            sampled="i % 3 > 0",
        )
        return running_counts.selectExpr(
            "i", f"if(i % 3 > 0, r + rest, sampled + {int(residue == 1)} * rest) AS r"
        )

    merge_jobs = [
        partial(merge_with_residue, 1, "s0, 0L, r1", "s1, 0L, r2"),
        partial(merge_with_residue, 2, "s0, s1, r2", "s2, s3, r4"),
    ]
    merged_mod1, merged_mod2 = run_concurrently(text.sparkSession, merge_jobs)
    return merged_mod1.union(merged_mod2).groupBy("i").agg(F.sum("r").alias("r"))
