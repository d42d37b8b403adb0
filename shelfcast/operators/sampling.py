"""Deterministic splits, chunks and shards. The same rows and seed always give the same assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    collect_list,
    expr,
    get,
    lit,
    row_number,
    when,
)

from shelfcast import keys
from shelfcast.defaults import SEED
from shelfcast.functions.calendar import year_month
from shelfcast.functions.chance import seeded_hash, uniform
from shelfcast.operators.ranking import shuffle_rank
from shelfcast.periods import Period

# Fraction of the holdout rows used for validation; the same fraction is used for testing.
SPLIT_FRACTION = 0.05

CHUNK_ROWS = 500_000
BATCH_ROWS = 32


def assign_hash_split(
    seed: int = SEED,
    fraction: float = SPLIT_FRACTION,
    key: Sequence[str] = keys.SERIES_DAY_KEY,
) -> Column:
    """Assign about ``fraction`` of the rows to each of ``validation`` and ``test``, and the rest to ``unused``.

    For a given seed the split depends only on the row's key, so it is stable when other rows are added or removed.
    """
    random_value = uniform(key, seed, "slice")
    return (
        when(random_value < fraction, "validation")
        .when(random_value >= 1 - fraction, "test")
        .otherwise("unused")
    )


def split_by_time(
    rows: DataFrame,
    training: Period,
    holdout: Period,
    seed: int = SEED,
    fraction: float = SPLIT_FRACTION,
) -> DataFrame:
    """Add ``split_name`` and ``shuffle_rank``, with validation and test splits of exact size.

    Rows in the training period are labelled ``train``. Holdout rows are randomly ordered; the first ``fraction``
    are ``validation``, the last ``fraction`` are ``test``, and the rest ``unused``. Rows outside both periods are dropped.
    """
    split_name = expr(
        f"CASE WHEN shuffle_rank <= floor({fraction}BD * group_size) THEN 'validation'"
        f" WHEN shuffle_rank > floor((1 - {fraction}BD) * group_size) THEN 'test' ELSE 'unused' END"
    )
    holdout_rows = shuffle_rank(
        rows.filter(holdout.holds()), keys.SERIES_DAY_KEY, seed, "holdout"
    ).withColumn("split_name", split_name)
    train_rows = rows.filter(training.holds()).withColumn("split_name", lit("train"))
    return train_rows.unionByName(
        holdout_rows.drop("group_size"), allowMissingColumns=True
    )


def split_into_chunks(
    rows: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    batch_rows: int = BATCH_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly order the rows and add ``chunk_no``, ``row_position`` within the chunk, and ``batch_no``, all 1-based.

    The number of chunks is ``max(1, row_count // chunk_rows)``. Chunk sizes differ by at most one row,
    with the larger chunks first.
    """
    chunked = shuffle_rank(rows, keys.SERIES_DAY_KEY, seed, "chunk").selectExpr(
        "*",
        f"greatest(1, group_size DIV {chunk_rows}) AS _chunks",
        "group_size DIV _chunks AS _short_size",
        "group_size % _chunks AS _long_chunks",
        "shuffle_rank - 1 AS _before",
        "if(_before < _long_chunks * (_short_size + 1),"
        " _before DIV (_short_size + 1), (_before - _long_chunks) DIV _short_size) AS _chunk",
        "shuffle_rank - _chunk * _short_size - least(_chunk, _long_chunks) AS row_position",
        f"(row_position - 1) DIV {batch_rows} + 1 AS batch_no",
    )
    return chunked.selectExpr(
        *rows.columns, "int(_chunk + 1) AS chunk_no", "row_position", "batch_no"
    )


def assign_shards(rows: DataFrame, shard_count: int, seed: int = SEED) -> DataFrame:
    """Add ``shard``, assigned round-robin within each month, and randomly order the rows in each shard.

    Shards are stratified by month: their row counts for any month differ by at most one. Assignments are computed
    on the keys only, then matched to the full rows in the same shuffle that orders them. Each partition is then
    sorted by shard, ready to be written.
    """
    ranked = shuffle_rank(
        rows.select(*keys.SERIES_DAY_KEY, year_month().alias("_month")),
        keys.SERIES_DAY_KEY,
        seed,
        "deal",
        ["_month"],
    )
    assignments = ranked.selectExpr(
        *keys.SERIES_DAY_KEY, f"int((shuffle_rank - 1) % {shard_count} + 1) AS shard"
    )
    combined = rows.unionByName(assignments, allowMissingColumns=True).withColumn(
        "_place", seeded_hash(keys.SERIES_DAY_KEY, seed, "shard order")
    )
    # Within a key, data rows (null shard) sort first and the nth one takes the nth assignment.
    # Assignment rows index past the end of the array, so they get null and are filtered out.
    key_window = Window.partitionBy("_place", *keys.SERIES_DAY_KEY).orderBy(
        asc_nulls_first("shard")
    )
    shard_ids = collect_list("shard").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        combined.repartitionByRange("_place")
        .withColumn("shard", get(shard_ids, row_number().over(key_window) - 1))
        .filter("shard IS NOT NULL")
        .sortWithinPartitions("shard", "_place", *keys.SERIES_DAY_KEY)
        .drop("_place")
    )
