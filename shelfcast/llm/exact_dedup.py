"""Exact deduplication of texts, ignoring whitespace.

Each input partition builds one counting quotient filter per fingerprint shard. The filters are then merged by
shard to find the fingerprints that occur more than once. Only texts with those fingerprints are compared byte by
byte, so a hash collision can add work but never causes a document to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.quotient_filter import CountingQuotientFilter
from shelfcast.operators.joins import join_aggregate
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _build_filters(
    n_shards: int, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprints = pa.chunked_array(
        [batch["fingerprint"] for batch in partition], pa.int64()
    ).to_numpy()
    fingerprints = fingerprints[np.argsort(fingerprints % n_shards)]
    shard_ids, shard_starts = np.unique(fingerprints % n_shards, return_index=True)
    shard_values = np.split(fingerprints.view(np.uint64), shard_starts)[1:]
    filters = pa.array(
        [CountingQuotientFilter.of(values).to_bytes() for values in shard_values],
        pa.binary(),
    )
    yield pa.record_batch({"shard": shard_ids, "filter": filters})


def _find_duplicate_fingerprints(shard: pa.Table) -> pa.Table:
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
    )
    fingerprints, counts = merged.items()
    return pa.table(
        {
            "fingerprint": fingerprints[counts > 1].view(np.int64),
            "count": counts[counts > 1],
        }
    )


def group_exact_duplicates(
    documents: DataFrame,
    *,
    shard_rows: int = 500_000,
    fingerprint: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select a canonical row for each group.

    The canonical row has the most code points in its original text, with ties broken by smallest id.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without whitespace). Null text is treated as empty, and null ids sort last in ties. Duplicate rows each
    count towards ``group_size`` and get identical results. Texts are never truncated. Other columns are ignored
    regardless of name, and empty input produces empty output.

    Args:
        shard_rows: Approximate maximum number of fingerprints merged per task. Does not affect the result.
        fingerprint: Hash function mapping a text column to a long. Does not affect the result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    text = coalesce(col("text").cast("string"), lit(""))
    hashed_df = documents.select(
        "doc_id",
        length(text).alias("n_chars"),
        regexp_replace(text, _WHITE_SPACE, "").alias("content"),
    ).withColumn("fingerprint", fingerprint("content").cast("long"))

    n_shards = max(
        documents.count() // shard_rows + 1, spark.sparkContext.defaultParallelism
    )
    filters = hashed_df.select("fingerprint").mapInArrow(
        partial(_build_filters, n_shards), "shard long, filter binary"
    )
    duplicates = filters.groupBy("shard").applyInArrow(
        _find_duplicate_fingerprints, "fingerprint long, count long"
    )
    ranked_df = hashed_df.join(
        materialize(duplicates, "repeated"), "fingerprint", "left"
    ).select(
        "doc_id",
        struct(-col("n_chars"), isnull("doc_id"), "doc_id").alias("rank"),
        sha2("content", 256).alias("text_sha256"),
        when(col("count") > 1, col("content")).alias("content"),
    )
    ranked_df = materialize(ranked_df, "routed")

    unique_df = ranked_df.filter("content IS NULL").withColumns(
        {"best": col("rank"), "group_size": lit(1).cast("long")}
    )
    candidates_df = ranked_df.filter("content IS NOT NULL")
    groups_df = candidates_df.groupBy("content").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return unique_df.unionByName(
        join_aggregate(candidates_df, groups_df, ["content"], "inner")
    ).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        col("rank").eqNullSafe(col("best")).alias("kept"),
        "text_sha256",
    )
