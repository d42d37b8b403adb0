"""Exact ranking within groups that are too large for a single task.

Each group is split into range buckets along its sort order. Rows are ranked within each bucket in
parallel, then offset by the sizes of the preceding buckets. Only the bucket sizes of a group are
shuffled to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright

from shelfcast.functions.chance import seeded_hash
from shelfcast.sources.ordered import with_storage_row_number
from shelfcast.sources.scratch import materialize

_BUCKETS_PER_TASK = 16


def compute_bucket_offsets(
    rows: DataFrame, group_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Return ``rows_before`` (the row count of preceding buckets) and the total ``group_size`` per group and bucket."""
    return compute_offsets_from_sizes(
        rows.groupBy(*group_cols, bucket_col).agg(count("*").alias("size")),
        group_cols,
        bucket_col,
    )


def compute_offsets_from_sizes(
    bucket_sizes: DataFrame, group_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Like ``compute_bucket_offsets``, but from a precomputed ``size`` for each group and bucket."""
    group_window = Window.partitionBy(*group_cols)
    return bucket_sizes.select(
        *group_cols,
        bucket_col,
        (F.sum("size").over(group_window.orderBy(bucket_col)) - col("size")).alias(
            "rows_before"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )


def shuffle_rank(
    rows: DataFrame,
    key: Sequence[str],
    seed: int,
    salt: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``shuffle_rank``, a random permutation of 1 to ``group_size`` within each group.

    ``key`` must uniquely identify a row, and group columns must not be null. Ranks are deterministic for the
    same rows and seed, regardless of input order or partitioning.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (n_partitions * _BUCKETS_PER_TASK).bit_length()
    hashed = rows.withColumn("_ticket", seeded_hash(key, seed, salt))
    hashed = hashed.withColumn("_bucket", shiftright("_ticket", 64 - bucket_bits))
    offsets = compute_bucket_offsets(hashed, group_cols, "_bucket")
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy("_ticket", *key)
    return hashed.join(offsets, [*group_cols, "_bucket"]).select(
        *rows.columns,
        (col("rows_before") + row_number().over(bucket_window)).alias("shuffle_rank"),
        "group_size",
    )


def rank_by_sorting(
    rows: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``row_position`` within its group. Suits a few groups of any size and sort keys of any type.

    The files that a range-partitioned sort writes to a scratch table serve as the buckets.
    """
    return with_storage_row_number(
        materialize(rows.orderBy(group_col, *order_cols), "sorted", (group_col,)),
        [group_col],
    )
