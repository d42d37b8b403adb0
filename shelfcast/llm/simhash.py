"""Near-duplicate detection with SimHash (Charikar, 2002), using a self-join of binary tries.

Two fingerprints within Hamming distance ``k`` match on at least one of any ``k + 1`` disjoint bit blocks.
Distinct fingerprints are therefore bucketed by each block, and each bucket is self-joined as a trie within
one task. Oversized buckets are split again on blocks of their remaining bits, without losing any matches.
Tasks emit one edge per matched fingerprint rather than all pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfcast.llm.components import connected_components
from shelfcast.llm.hamming_trie import HammingTries
from shelfcast.llm.strings import StringBuffer
from shelfcast.llm.workers import map_texts
from shelfcast.operators.joins import join_aggregate
from shelfcast.sources.scratch import materialize

_SEED = 42
_COUNT_BATCH_SIZE = 2**16 - 1
_MIN_SPLIT_SIZE = 128
_SHARDS_PER_TASK = 4


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a signed 64-bit fingerprint with the bits that are set in over half of the text's shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COUNT_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _COUNT_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _compute_fingerprints(shingle_words: int, texts: StringBuffer) -> pa.Array:
    return pa.array([simhash(text, shingle_words) for text in texts], pa.int64())


def _extend_mask(mask: int, n_blocks: int) -> Column:
    """Split the unset bits of ``mask`` into ``n_blocks`` blocks and return an array of ``mask`` ORed with each."""
    bits = np.int64(1) << np.arange(64)
    blocks = np.array_split(bits[bits & mask == 0], n_blocks)
    return array(
        *(lit(mask | int(np.bitwise_or.reduce(block))).cast("long") for block in blocks)
    )


def _build_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Group fingerprints that match under ``mask`` into buckets of 2 to ``max_bucket_size`` rows.

    Any two fingerprints within ``max_distance`` bits share at least one bucket.
    """
    oversized, masks, completed = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        extended_masks = coalesce(
            *(
                when(col("mask") == mask, _extend_mask(mask, max_distance + 1))
                for mask in masks
            )
        )
        bucketed = oversized.select(
            "fingerprint", explode(extended_masks).alias("mask")
        )
        bucketed = bucketed.withColumn("bits", expr("fingerprint & mask"))
        bucket_sizes = bucketed.groupBy("mask", "bits").count().filter("count > 1")
        bucketed = materialize(
            join_aggregate(bucketed, bucket_sizes, ["mask", "bits"], "inner"), "buckets"
        )
        completed.append(bucketed.filter(col("count") <= max_bucket_size))
        oversized = bucketed.filter(col("count") > max_bucket_size)
        masks = oversized.agg(collect_set("mask")).first()[0]
    return reduce(DataFrame.unionByName, completed).drop("count")


def _link_within_buckets(buckets: pa.Table, max_distance: int) -> pa.Table:
    masks, bits, fingerprints = (
        buckets[name].to_numpy() for name in ("mask", "bits", "fingerprint")
    )
    order = np.lexsort([fingerprints.view(np.uint64), bits, masks])
    fingerprints = fingerprints[order]
    same_bucket = (np.diff(masks[order]) == 0) & (np.diff(bits[order]) == 0)
    representatives = fingerprints[
        HammingTries.of(fingerprints.view(np.uint64), same_bucket).groups(max_distance)
    ]
    return pa.table({"a": fingerprints, "b": representatives}).filter(
        fingerprints != representatives
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 50_000
) -> DataFrame:
    """Add a ``root`` column identifying each row's connected component. ``fingerprint`` values must be distinct.

    Trie size is capped by ``max_bucket_size`` and by the average number of fingerprints per task. Neither limit
    affects the result.
    """
    n_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(fingerprints.count() // n_tasks, _MIN_SPLIT_SIZE)
    buckets = _build_buckets(
        fingerprints,
        max_distance,
        max(min(max_bucket_size, rows_per_task), 2**max_distance),
    )
    n_shards = max(buckets.count() // max_bucket_size + 1, _SHARDS_PER_TASK * n_tasks)
    shards = buckets.withColumn(
        "shard", pmod(xxhash64("mask", "bits"), lit(n_shards))
    ).groupBy("shard")
    edges = shards.applyInArrow(
        lambda shard: _link_within_buckets(shard, max_distance), "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids, unless their texts are also equal."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's root, and each root's representative document."""
    fingerprint = map_texts(
        documents.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprinted = documents.select(
        "doc_id", _row_key().alias("key"), fingerprint.alias("fingerprint")
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("own")
    )
    clustered = cluster_fingerprints(materialize(distinct, "distinct"), max_distance)
    return (
        fingerprinted,
        clustered,
        clustered.groupBy("root").agg(F.min("own").alias("first")),
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents that are connected by fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (see ``simhash``) and ``component_id``, the
    group's smallest id. Null and blank texts have fingerprint 0 and are matched like any other text.
    ``component_id`` is null only if every id in the group is null. Duplicate rows get the same result, and long
    texts are not truncated. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    fingerprinted, clustered, representatives = _cluster_documents(
        documents, shingle_words, max_distance
    )
    components = join_aggregate(clustered, representatives, ["root"], "inner").select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    return fingerprinted.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept. Ties, including exact duplicate rows, are broken by hash.
    """
    _, _, representatives = _cluster_documents(documents, shingle_words, max_distance)
    keyed_rows = documents.select(struct("*").alias("row"), _row_key().alias("key"))
    candidates = keyed_rows.join(
        materialize(representatives.select("first.key"), "kept"), "key", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
