"""Compute the document frequency of each pair of ids using an external merge of compressed runs.

Each *block* of documents spills its (pair, document) records into sorted, zstd-compressed *runs*, partitioned by
*radix*: the low bits of the pair's first id. Pairs sort by first id, so all pairs that share it are contiguous.

Runs with the same radix go through a heap-based k-way merge with bounded fan-in until one remains. The final merge
sees each first id's pairs consecutively and flags those with the highest count. The totals are then propagated back
down the merge tree, and at the leaves each run's records are matched against them to compute per-document sums.

Each task therefore reads a bounded number of runs, whether a pair occurs in one document or in all of them.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.llm.strings import lengths_to_offsets
from shelfcast.sources.scratch import materialize

ID_BITS = 24
"""A pair is encoded as one integer: its first id shifted left by this many bits, plus its second id."""

_FRAME_NUMBERS = 1 << 14
_FRAMES_TYPE = "array<binary>"

RUN_SCHEMA = f"radix int, n_slots int, pairs {_FRAMES_TYPE}, holders {_FRAMES_TYPE}, slots {_FRAMES_TYPE}, times {_FRAMES_TYPE}"
"""Schema of a run: distinct ``pairs`` with their document frequencies (``holders``), followed by each record's
document index in the block (``slots``) and occurrence count (``times``)."""

_TOTALS_SCHEMA = f"radix int, node long, pairs {_FRAMES_TYPE}, holders {_FRAMES_TYPE}, is_best {_FRAMES_TYPE}"


def compress_frames(numbers: np.ndarray) -> list[bytes]:
    """Compress non-negative integers into zstd frames, grouping bytes by significance for better compression."""
    frames = []
    for start in range(0, len(numbers), _FRAME_NUMBERS):
        chunk = numbers[start : start + _FRAME_NUMBERS]
        width = np.min_scalar_type(int(chunk.max())).itemsize
        byte_planes = chunk.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        frames.append(bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1))
    return frames


def _decompress_frames(packed: pa.ListScalar) -> Iterator[np.ndarray]:
    for frame in packed.values:
        content = frame.as_py()
        byte_planes = np.frombuffer(
            zstandard.decompress(content[1:]), np.uint8
        ).reshape(content[0], -1)
        yield np.ascontiguousarray(byte_planes.T).view(
            f"<u{content[0]}"
        ).ravel().astype(np.int64)


def unpack(packed: pa.ListScalar) -> np.ndarray:
    """Decompress the output of ``compress_frames`` into a single array."""
    return np.concatenate([np.zeros(0, np.int64), *_decompress_frames(packed)])


def spill_runs(
    pairs: np.ndarray,
    numbers: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
    radix_bits: int,
) -> list[dict]:
    """Build a block's sorted runs. Occurrence ``i`` is the pair ``pairs[numbers[i]]`` in document ``slots[i]``."""
    radixes = pairs >> ID_BITS & (1 << radix_bits) - 1
    order = np.lexsort([pairs, radixes])
    records, term_freqs = np.unique(
        np.argsort(order)[numbers] * n_slots + slots, return_counts=True
    )
    pair_indices, slots = np.divmod(records, n_slots)
    pairs, radixes, doc_freqs = (
        pairs[order],
        radixes[order],
        np.bincount(pair_indices, minlength=len(pairs)),
    )
    record_offsets = lengths_to_offsets(doc_freqs)
    runs = []
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(radixes, prepend=-1)), len(pairs)]
    ):
        record_slice = slice(record_offsets[start], record_offsets[end])
        runs.append(
            {
                "radix": int(radixes[start]),
                "n_slots": n_slots,
                "pairs": compress_frames(np.diff(pairs[start:end], prepend=0)),
                "holders": compress_frames(doc_freqs[start:end]),
                "slots": compress_frames(
                    np.diff(slots[record_slice], prepend=0) % n_slots
                ),
                "times": compress_frames(term_freqs[record_slice]),
            }
        )
    return runs


def _iter_pair_counts(
    pairs: pa.ListScalar, holders: pa.ListScalar
) -> Iterator[tuple[int, int]]:
    """Yield a run's (pair, document frequency) tuples, holding one frame in memory at a time."""
    last_pair = 0
    for deltas, counts in zip(_decompress_frames(pairs), _decompress_frames(holders)):
        decoded_pairs = last_pair + np.cumsum(deltas)
        last_pair = decoded_pairs[-1]
        yield from zip(memoryview(decoded_pairs), memoryview(counts))


def merge_runs(runs: pa.Table) -> pa.Table:
    """Merge runs with the same radix, summing document frequencies and flagging the top pairs of each first id."""
    merged = heapq.merge(*map(_iter_pair_counts, runs["pairs"], runs["holders"]))
    pair_counts = (
        (pair, sum(map(itemgetter(1), entries)))
        for pair, entries in groupby(merged, itemgetter(0))
    )
    pairs = array("q")
    doc_freqs = array("q")
    is_best = array("b")
    for _, group in groupby(pair_counts, lambda entry: entry[0] >> ID_BITS):
        group_pairs, counts = zip(*group)
        max_count = max(counts)
        pairs.extend(group_pairs)
        doc_freqs.extend(counts)
        is_best.extend(count == max_count for count in counts)
    return pa.table(
        {
            "radix": runs["radix"][:1],
            "node": runs["parent"][:1],
            "pairs": [compress_frames(np.diff(pairs, prepend=0))],
            "holders": [compress_frames(np.asarray(doc_freqs))],
            "is_best": [compress_frames(np.asarray(is_best))],
        }
    )


def _lookup_run_totals(
    runs: pa.Table, totals: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each run's corpus-wide document frequencies and ``is_best`` flags from its parent's ``totals``."""
    pairs, doc_freqs, is_best = (
        unpack(totals[name][0]) for name in ("pairs", "holders", "is_best")
    )
    pairs = np.cumsum(pairs)
    for run_pairs in runs["pairs"]:
        indices = np.searchsorted(pairs, np.cumsum(unpack(run_pairs)))
        yield doc_freqs[indices], is_best[indices]


def _propagate_totals(runs: pa.Table, totals: pa.Table) -> pa.Table:
    doc_freqs, is_best = zip(
        *(
            (compress_frames(counts), compress_frames(flags))
            for counts, flags in _lookup_run_totals(runs, totals)
        )
    )
    run_columns = {name: runs[name] for name in ("radix", "node", "pairs")}
    return pa.table(
        {**run_columns, "holders": list(doc_freqs), "is_best": list(is_best)}
    )


def _compute_contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Compute each run's partial sums for the documents in its block."""
    sums = {"count_sum": [], "n_best": []}
    for row, pair_totals in enumerate(_lookup_run_totals(runs, totals)):
        doc_freqs, slot_deltas, term_freqs = (
            unpack(runs[name][row]) for name in ("holders", "slots", "times")
        )
        n_slots = runs["n_slots"][row].as_py()
        slots = np.cumsum(slot_deltas) % n_slots
        for output_column, values in zip(sums.values(), pair_totals):
            slot_sums = np.zeros(n_slots, np.int64)
            np.add.at(slot_sums, slots, np.repeat(values, doc_freqs) * term_freqs)
            output_column.append(compress_frames(slot_sums))
    return pa.table({"block": runs["node"], **sums})


def _sum_contributions(parts: pa.Table) -> pa.Table:
    sums = {name: sum(map(unpack, parts[name])) for name in ("n_best", "count_sum")}
    slots = np.arange(len(sums["n_best"]), dtype=np.int32)
    return pa.table(
        {"block": pa.repeat(parts["block"][0], len(slots)), "slot": slots, **sums}
    )


def _explode_runs(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand merged runs to one row per pair, yielding one record batch per frame."""
    for runs in partition:
        for run in zip(runs["pairs"], runs["holders"], runs["is_best"]):
            last_pair = 0
            for deltas, doc_freqs, is_best in zip(*map(_decompress_frames, run)):
                pairs = last_pair + np.cumsum(deltas)
                (a, b), last_pair = np.divmod(pairs, 1 << ID_BITS), pairs[-1]
                columns = [
                    a.astype(np.int32),
                    b.astype(np.int32),
                    doc_freqs,
                    is_best.astype(bool),
                ]
                yield pa.record_batch(columns, names=["a", "b", "holders", "is_best"])


def _build_merge_tree(
    runs: DataFrame, fan_in: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's runs with their ``parent``, leaves first, and the fully merged run for each radix."""
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs at a time")
    level = runs.withColumnRenamed("block", "node")
    n_nodes = runs.select("block").distinct().count()
    levels = []
    while not levels or n_nodes > 1:
        n_nodes = max(-(-n_nodes // fan_in), 1)
        levels.append(level.withColumn("parent", pmod(xxhash64("node"), lit(n_nodes))))
        counts = levels[-1].select("radix", "parent", "pairs", "holders")
        level = materialize(
            counts.groupBy("radix", "parent").applyInArrow(merge_runs, _TOTALS_SCHEMA),
            "merged-runs",
        )
    return levels, level


def count_pairs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Return each pair (``a``, ``b``) with its document frequency (``holders``) and ``is_best`` flag.

    ``runs`` must be materialized and have a ``block`` column.
    """
    _, totals = _build_merge_tree(runs, fan_in)
    return totals.mapInArrow(
        _explode_runs, "a int, b int, holders long, is_best boolean"
    )


def sum_pair_counts(runs: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate the pair occurrences of each document, identified by ``block`` and ``slot``.

    ``count_sum`` is the sum of their document frequencies, and ``n_best`` counts the occurrences whose pair is the
    most frequent for its first id. ``runs`` must be materialized and have a ``block`` column. Blocks with no runs
    produce no rows. About ``fan_in`` runs are merged at a time.
    """
    levels, totals = _build_merge_tree(runs, fan_in)
    for children in reversed(levels):
        parent_totals = totals.selectExpr(
            "radix", "node AS parent", "pairs", "holders", "is_best"
        )
        cogrouped = children.groupBy("radix", "parent").cogroup(
            parent_totals.groupBy("radix", "parent")
        )
        if children is not levels[0]:
            totals = cogrouped.applyInArrow(_propagate_totals, _TOTALS_SCHEMA)
    partial_sums = cogrouped.applyInArrow(
        _compute_contributions,
        f"block long, count_sum {_FRAMES_TYPE}, n_best {_FRAMES_TYPE}",
    )
    return partial_sums.groupBy("block").applyInArrow(
        _sum_contributions, "block long, slot int, n_best long, count_sum long"
    )
