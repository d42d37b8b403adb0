"""Removing repeated passages, with a suffix array that is spread over the cluster.

A *window* is the first ``min_bytes`` bytes of a suffix. Only the order among suffixes with equal windows
matters, so the array is built in shards that each hold all occurrences of their windows:

1. Documents are dealt into blocks. Each window picks an *anchor* by winnowing, and equal windows pick equal
   anchors. Anchors are counted over the whole corpus; a window whose anchor occurs once has no equal.
2. Neighbouring windows with one anchor travel together, as one *piece* of text, to the anchor's shard.
3. Each shard sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes.
4. The later occurrences go back to their blocks, where they are cut out.

Hashes only route; bytes decide. Copies of a piece are combined before they leave a block, and the windows of
an anchor too common for one task are dealt singly, by all their bytes. The documents are shuffled once.

With ``one_array``, steps 2 and 3 give way to a single suffix array of all text that step 1 leaves, which
``suffix_ranks`` builds across the cluster. That moves every suffix many times, and gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    lag,
    length,
    octet_length,
    shiftright,
)
from xxhash import xxh3_64_intdigest

from shelfcast.llm.difference_cover import find_repeat_positions
from shelfcast.llm.strings import (
    StringBuffer,
    batch_ranges,
    group_into_lists,
    merge_spans,
    lengths_to_offsets,
    ranges,
)
from shelfcast.llm.suffix_ranks import rank_suffixes, running_sums
from shelfcast.llm.winnowing import SelectedGrams, winnow
from shelfcast.llm.workers import CHUNK_BYTES, struct_array, to_utf8_bytes
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 32
_SORT_BATCH_SIZE = 1 << 17
_BLOCKS_PER_TASK = 2
_RANKS_AT_ONCE = 1 << 14


def _sort_block(block: pa.Table) -> tuple[pa.Array, StringBuffer]:
    """A block's ids and texts, earliest first. A position in these texts names a place in the block."""
    block = block.sort_by(
        [(name, "ascending") for name in ("doc_id", "checksum", "text")]
    )
    return block["doc_id"].combine_chunks(), StringBuffer.of(block["text"])


def _parcels(address: str, addresses: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row per address with the lists of values for it, which shuffles far cheaper than a row per value."""
    order = np.argsort(addresses, kind="stable")
    distinct, owners = np.unique(addresses[order], return_inverse=True)
    lists = {
        name: group_into_lists(pa.array(column[order]), owners, len(distinct))
        for name, column in values.items()
    }
    return pa.table({address: distinct, **lists})


def _flatten_column(parcels: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(parcels[column]).to_numpy()


@dataclass(frozen=True)
class _DedupTasks:
    """What the tasks do, in the order of the methods."""

    window: int
    n_shards: int
    max_anchor_count: int

    def _picks(self, texts: StringBuffer) -> SelectedGrams:
        return winnow(texts, max(self.window // 3, 1), self.window)

    def count_anchors(self, block: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            self._picks(StringBuffer.of(block["text"])).hash, return_counts=True
        )
        parcels = _parcels(
            "shard",
            anchors % self.n_shards,
            anchors=anchors,
            counts=counts.astype(np.int32),
        )
        return parcels.append_column(
            "block", pa.repeat(block["block"][0], len(parcels))
        )

    def find_shared_anchors(self, parcels: pa.Table) -> pa.Table:
        anchors = _flatten_column(parcels, "anchors")
        blocks = np.repeat(
            parcels["block"].to_numpy(),
            pc.list_value_length(parcels["anchors"]).to_numpy(),
        )
        numbers = pa.array(anchors).dictionary_encode().indices.to_numpy()
        totals = np.bincount(numbers, _flatten_column(parcels, "counts"))[numbers]
        shared = totals > 1
        crowded = totals[shared] > self.max_anchor_count
        return _parcels(
            "block", blocks[shared], anchors=anchors[shared], crowded=crowded
        )

    def _distinct_pieces(
        self, data: bytes, picks: SelectedGrams, crowded: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """The routing key, start and bytes of the first copy of each piece in a block."""
        pieces, windows = set(), set()
        columns = (picks.hash, picks.first_window, picks.n_windows, crowded)
        for anchor, start, n_windows, is_crowded in zip(*map(memoryview, columns)):
            piece = data[start : start + n_windows + self.window - 1]
            if piece in pieces:
                continue
            pieces.add(piece)
            if not is_crowded:
                yield anchor, start, piece
                continue
            for offset in range(n_windows):
                window = piece[offset : offset + self.window]
                if window not in windows:
                    windows.add(window)
                    yield xxh3_64_intdigest(window) >> 1, start + offset, window

    def _shared_picks(
        self, texts: StringBuffer, shared: pa.Table
    ) -> tuple[SelectedGrams, np.ndarray]:
        """The picks whose anchors occur more than once, and whether each is crowded."""
        picks = self._picks(texts)
        found = (
            pc.index_in(picks.hash, pa.array(_flatten_column(shared, "anchors")))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            SelectedGrams(*(column[found >= 0] for column in picks)),
            _flatten_column(shared, "crowded")[found[found >= 0]],
        )

    def cut_stretches(self, block: pa.Table, shared: pa.Table) -> pa.Table:
        """The ``text`` of each longest run of windows whose anchors are shared, in parts of a bounded length."""
        doc_ids, texts = _sort_block(block)
        picks, _ = self._shared_picks(texts, shared)
        firsts = picks.first_window
        ends = picks.first_window + picks.n_windows
        starts, ends, _ = merge_spans(
            firsts, ends, texts.owner(firsts) + firsts // _RANKS_AT_ONCE
        )
        lengths = ends - starts + self.window - 1
        return pa.table(
            {
                "doc_id": doc_ids.take(texts.owner(starts)),
                "block": pa.repeat(block["block"][0], len(starts)),
                "start": starts,
                "text": StringBuffer(
                    texts.data[ranges(starts, lengths)], lengths_to_offsets(lengths)
                )
                .to_arrow()
                .cast(pa.binary()),
            }
        )

    def cut_pieces(self, block: pa.Table, shared: pa.Table) -> pa.Table:
        """The pieces whose anchors are shared. Later copies of a piece travel as a stretch without its bytes."""
        doc_ids, texts = _sort_block(block)
        picks, crowded = self._shared_picks(texts, shared)
        distinct = list(self._distinct_pieces(texts.data.tobytes(), picks, crowded))
        keys, starts = (
            np.array([row[field] for row in distinct], np.int64) for field in (0, 1)
        )
        pieces = pa.array([row[2] for row in distinct], pa.binary())
        ends = starts + pc.binary_length(pieces).to_numpy() - self.window + 1

        # Distinct pieces lie inside the picked stretches, so the edges that do not cancel bound the copies.
        edges = np.concatenate(
            [picks.first_window, picks.first_window + picks.n_windows, starts, ends]
        )
        edges, times = np.unique(edges, return_counts=True)
        copy_starts, copy_ends = edges[times % 2 == 1].reshape(-1, 2).T
        keys = np.append(keys, np.full(len(copy_starts), block["block"][0].as_py()))
        starts = np.append(starts, copy_starts)
        ends = np.append(ends, copy_ends)
        return pa.table(
            {
                "shard": keys % self.n_shards,
                "key": (keys // self.n_shards).astype(np.int32),
                "doc_id": doc_ids.take(texts.owner(starts)),
                "block": pa.repeat(block["block"][0], len(keys)),
                "start": starts,
                "n_windows": ends - starts,
                "piece": pa.concat_arrays(
                    [pieces, pa.nulls(len(copy_starts), pa.binary())]
                ),
            }
        )

    def find_repeats(self, pieces: pa.Table) -> pa.Table:
        """The stretches of a shard's windows that also occur earlier."""
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("key", "doc_id", "block", "start")]
        )
        keys, blocks, starts, counts = (
            pieces[name].to_numpy() for name in ("key", "block", "start", "n_windows")
        )
        texts = StringBuffer.of(pieces["piece"])
        firsts = np.unique(texts.distinct()[1], return_index=True)[1]
        firsts = firsts[texts.lengths[firsts] > 0]
        copies = np.setdiff1d(np.arange(len(pieces)), firsts, assume_unique=True)
        found = [(copies, starts[copies], counts[copies])]

        # The windows of one piece see their anchor at different offsets, so a piece alone has no equal windows.
        sizes = np.unique(keys[firsts], return_counts=True)[1]
        rows = firsts[np.repeat(sizes > 1, sizes)]
        texts = StringBuffer.of(pieces["piece"].take(rows))
        key_bounds = lengths_to_offsets(sizes[sizes > 1])
        for first, end in batch_ranges(texts.offsets[key_bounds], _SORT_BATCH_SIZE):
            part = texts.slice(key_bounds[first], key_bounds[end])
            later = find_repeat_positions(part, self.window)
            begins, ends, owners = merge_spans(later, later + 1, part.owner(later))
            origins = rows[key_bounds[first] + owners]
            found.append(
                (
                    origins,
                    starts[origins] + begins - part.offsets[owners],
                    ends - begins,
                )
            )
        origins, starts, counts = map(np.concatenate, zip(*found))
        return _parcels("block", blocks[origins], starts=starts, n_windows=counts)

    def cut_repeats(self, block: pa.Table, repeats: pa.Table) -> pa.Table:
        doc_ids, texts = _sort_block(block)
        starts = _flatten_column(repeats, "starts")
        ends = starts + _flatten_column(repeats, "n_windows") + self.window - 1
        starts, ends, owners = merge_spans(starts, ends, texts.owner(starts))
        stretches = np.diff(
            np.stack([starts, ends], 1).ravel(), prepend=0, append=len(texts.data)
        )
        stays = np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)
        n_removed = np.bincount(owners, ends - starts, len(texts)).astype(np.int64)
        spans = struct_array(
            start=starts - texts.offsets[owners], end=ends - texts.offsets[owners]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": texts.lengths,
                "removed": group_into_lists(spans, owners, len(texts)),
                "kept": StringBuffer(
                    texts.data[stays], lengths_to_offsets(texts.lengths - n_removed)
                )
                .to_arrow()
                .cast(pa.binary()),
            }
        )


def _find_repeats_with_global_suffix_array(
    stretches: DataFrame, window: int
) -> DataFrame:
    """The windows that also occur earlier, from comparing neighbours in the suffix array of all stretches in a row."""
    sized = materialize(stretches, "stretches").withColumn("size", length("text"))
    laid = running_sums(sized, ["block", "start"], sized.columns, end="size")
    places = laid.selectExpr("*", "explode(sequence(0, size - 1)) AS at").withColumn(
        "i", expr("end - size + at")
    )
    symbols = places.selectExpr(
        "i", "bigint(conv(hex(substring(text, at + 1, 1)), 16, 10)) + 1 AS s"
    )
    ranks = rank_suffixes(symbols, laid.agg(F.max("end")).first()[0] or 0, window)
    windows = places.filter(f"at + {window} <= size").selectExpr(
        "i",
        "doc_id",
        "block",
        "start + at AS start",
        f"substring(text, at + 1, {window}) AS bytes",
    )
    array = running_sums(
        windows.join(ranks, "i"), ["r", "i"], windows.columns, place="true"
    )

    # The last suffix of each part of the array is seen again by the next part.
    own_and_next = expr(
        f"sequence((place - 1) DIV {_RANKS_AT_ONCE}, place DIV {_RANKS_AT_ONCE})"
    )
    parts = array.withColumn("part", explode(own_and_next))
    previous = lag("bytes").over(Window.partitionBy("part").orderBy("place"))
    compared = parts.withColumn("opens", ~previous.eqNullSafe(col("bytes"))).filter(
        f"place > part * {_RANKS_AT_ONCE}"
    )
    runs = running_sums(
        compared, ["place"], ["i", "doc_id", "block", "start"], run="opens"
    )
    earliest = runs.groupBy("run").agg(
        expr("min(struct(doc_id IS NULL, doc_id, i)).i AS i")
    )
    later = runs.join(earliest, "i", "left_anti").groupBy(
        "block", expr(f"start DIV {_RANKS_AT_ONCE}")
    )
    found = later.agg(collect_list("start").alias("starts"))
    return found.selectExpr(
        "block", "starts", "array_repeat(1L, size(starts)) AS n_windows"
    )


def assign_blocks(documents: DataFrame, n_blocks: int) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` as bytes, the ``checksum`` of both, and its ``block``.

    Blocks are ranges of the checksum. So rows with one id, or with none, spread over all blocks, and ordering them
    by block and then within the block gives the same order for any number of blocks.
    """
    rows = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    rows = rows.withColumn("checksum", crc32(concat(to_utf8_bytes("doc_id"), "text")))
    return rows.withColumn("block", shiftright(col("checksum") * n_blocks, 32))


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    *,
    block_bytes: int = CHUNK_BYTES,
    max_anchor_count: int = 10_000,
    one_array: bool = False,
) -> DataFrame:
    """Cut out every byte that lies in a string of ``min_bytes`` bytes which also starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or further left in the same one. Strings never cross
    documents, may overlap, and are judged on the input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal runs, as ``start`` and ``end``
    byte offsets) and ``kept`` (the remaining bytes; a cut may split a character). A null text is empty. Null ids
    come last, rows with one id are ordered by the CRC-32 of id and text and then by text, and a repeated row is a
    later copy of itself. A long text is searched whole. Other columns are ignored, whatever their names, and no rows
    give no rows.

    Args:
        block_bytes: The text that one task holds at a time. It does not change the result.
        max_anchor_count: An anchor that occurs more often is spread over all shards. Nor does this.
        one_array: Build a single suffix array instead of one for each shard. Nor does this, but it costs far more.
    """
    if min_bytes < 2:
        raise ValueError("a repeated passage must be at least 2 bytes long")
    ship_package(documents.sparkSession)
    n_blocks = (
        documents.agg(
            F.sum(octet_length(to_utf8_bytes("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    ) // block_bytes + 1
    steps = _DedupTasks(min_bytes, n_blocks, max_anchor_count)

    def by(key: str, rows: DataFrame) -> GroupedData:
        """The tasks grow in number with the bytes, and not in size, whatever the session's settings."""
        n_tasks = max(
            n_blocks // _BLOCKS_PER_TASK,
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        return rows.repartition(n_tasks, key).groupBy(key)

    def blocks() -> GroupedData:
        return by("block", assign_blocks(documents, n_blocks))

    counted = blocks().applyInArrow(
        lambda block: steps.count_anchors(block),
        "shard long, anchors array<long>, counts array<int>, block long",
    )
    shared = by("shard", counted).applyInArrow(
        lambda parcels: steps.find_shared_anchors(parcels),
        "block long, anchors array<long>, crowded array<boolean>",
    )
    informed = blocks().cogroup(by("block", shared))
    if one_array:
        stretches = informed.applyInArrow(
            lambda block, parcels: steps.cut_stretches(block, parcels),
            "doc_id long, block long, start long, text binary",
        )
        repeats = _find_repeats_with_global_suffix_array(stretches, min_bytes)
    else:
        pieces = informed.applyInArrow(
            lambda block, parcels: steps.cut_pieces(block, parcels),
            "shard long, key int, doc_id long, block long, start long, n_windows long, piece binary",
        )
        repeats = by("shard", pieces).applyInArrow(
            lambda shard: steps.find_repeats(shard),
            "block long, starts array<long>, n_windows array<long>",
        )
    return (
        blocks()
        .cogroup(by("block", repeats))
        .applyInArrow(
            lambda block, parcels: steps.cut_repeats(block, parcels),
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )
