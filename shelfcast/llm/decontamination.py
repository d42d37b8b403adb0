"""Detect benchmark contamination in training documents.

The benchmark's word n-grams are compiled into Wu-Manber tables and broadcast, and each task scans its own
documents against them. A benchmark too large for a single broadcast is split into blocks, with one scan per block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.strings import (
    StringBuffer,
    build_alphabet,
    group_into_lists,
    merge_spans,
    lengths_to_offsets,
    ranges,
)
from shelfcast.llm.workers import map_texts, struct_array, to_utf8_bytes
from shelfcast.llm.wu_manber import WuManber
from shelfcast.operators.joins import join_aggregate
from shelfcast.sources.scratch import materialize

_WORD_ALPHABET = build_alphabet(rb"[0-9A-Za-z\x80-\xFF]")
_OVERLAP_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"
_ITEM_OVERHEAD_BYTES = 32
BLOCK_BYTES = 4 << 20


class _BenchmarkIndex:
    """Index of distinct benchmark n-grams, with one searcher per n-gram length and a posting list per n-gram."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = StringBuffer.of(items["text"]).words(_WORD_ALPHABET)
        vocabulary, word_ids = words.spellings.distinct()
        self.vocabulary = vocabulary.to_arrow()
        self.searchers = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            has_length = lengths == length
            starts = ranges(
                words.offsets[:-1][has_length], words.counts[has_length] - length + 1
            )
            ngrams, ngram_ids = np.unique(
                word_ids[starts[:, None] + np.arange(length)],
                axis=0,
                return_inverse=True,
            )
            ngram_ids, postings = np.divmod(
                np.unique(ngram_ids.ravel() * len(items) + words.owners[starts]),
                len(items),
            )
            self.searchers.append(
                (WuManber(ngrams), lengths_to_offsets(np.bincount(ngram_ids)), postings)
            )

    def search(self, texts: StringBuffer) -> pa.Array:
        words = texts.words(_WORD_ALPHABET)
        n_items = max(len(self.item_ids), 1)
        word_ids = (
            pc.index_in(words.spellings.to_arrow(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        matches = [np.zeros((3, 0), np.int64)]
        for searcher, posting_offsets, postings in self.searchers:
            starts, ngram_ids = searcher.find(word_ids)
            in_same_text = (
                words.owners[starts] == words.owners[starts + searcher.length - 1]
            )
            starts = starts[in_same_text]
            ngram_ids = ngram_ids[in_same_text]
            text_idx, ngram_ids = np.unique([words.owners[starts], ngram_ids], axis=1)
            n_postings = posting_offsets[ngram_ids + 1] - posting_offsets[ngram_ids]
            pair_keys = (
                np.repeat(text_idx, n_postings) * n_items
                + postings[ranges(posting_offsets[ngram_ids], n_postings)]
            )
            matches.append((starts, starts + searcher.length, pair_keys))
        starts, ends, pair_keys = map(np.concatenate, zip(*matches))
        starts, ends, _ = merge_spans(starts, ends, words.owners[starts])
        hits = ranges(starts, ends - starts)
        hit_text_idx, (pair_text_idx, pair_item_idx) = words.owners[hits], np.divmod(
            np.unique(pair_keys), n_items
        )
        return struct_array(
            n_words=words.counts,
            hit_words=group_into_lists(
                pa.array(hits - words.offsets[hit_text_idx]), hit_text_idx, len(texts)
            ),
            item_ids=group_into_lists(
                self.item_ids.take(pair_item_idx), pair_text_idx, len(texts)
            ),
        )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most ``block_bytes``, excluding each block's largest item."""
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes, n_blocks = octet_length("text") + _ITEM_OVERHEAD_BYTES, 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_block_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_block_size <= block_bytes:
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = n_blocks * max_block_size // block_bytes + 1


def _search_benchmark_block(block: DataFrame, window: int) -> Column:
    index = block.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(block.toArrow(), window)
    )
    return map_texts(
        block.sparkSession, lambda texts: index.value.search(texts), _OVERLAP_SCHEMA
    )


def _with_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its matches. Matches from later blocks are materialized and joined by digest."""
    first_block, *other_blocks = _blocks(benchmark, block_bytes)
    digest = sha2(to_utf8_bytes("text"), 256).alias("digest")
    df = documents.select(
        struct("*").alias("row"),
        digest,
        _search_benchmark_block(first_block, window).alias("found"),
    )
    matches = array("found")
    if other_blocks:
        scans = (
            documents.select(
                digest, _search_benchmark_block(block, window).alias("found")
            )
            for block in other_blocks
        )
        hit_dfs = [
            materialize(scan.filter("size(found.hit_words) > 0").distinct(), "hits")
            for scan in scans
        ]
        other_hits = (
            reduce(DataFrame.unionByName, hit_dfs)
            .groupBy("digest")
            .agg(collect_list("found").alias("more"))
        )
        df, matches = join_aggregate(df, other_hits, ["digest"]), concat(
            matches, coalesce("more", array())
        )

    def merge_field(field: str) -> Column:
        return sort_array(array_compact(array_distinct(flatten(matches[field])))).alias(
            field
        )

    return df.select(
        "row", "found.n_words", merge_field("hit_words"), merge_field("item_ids")
    )


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every n-gram of ``window`` words that a document shares with a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than
    ``window`` are matched in full, and items with no words are ignored.

    Returns one row per input row, regardless of id: ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions
    of the matched words) and ``item_ids`` (sorted strings). Null text has no words. Duplicate items count once.
    An item with a null id contributes to ``hit_words`` but not to ``item_ids``. An empty benchmark matches nothing,
    and empty input produces empty output. Texts and items are never truncated. Other columns are ignored
    regardless of name.

    Args:
        block_bytes: Bytes of benchmark text per broadcast. Does not affect the result.
    """
    overlap_df = _with_overlap(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return overlap_df.select("row.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_benchmark_overlap`` finds a match, preserving all columns."""
    return (
        _with_overlap(documents, benchmark, window, block_bytes)
        .filter("size(hit_words) = 0")
        .select("row.*")
    )
