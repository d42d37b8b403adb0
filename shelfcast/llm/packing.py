"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Each full-length piece forms its own sequence. The rest are hash-partitioned into shards, so that every shard reflects
the corpus's length distribution, and each shard is packed by bin completion. The waste from packing shards
independently ends up in their least-filled sequences, so those are merged across shards and repacked until one shard
remains. Only lengths and checksums are shuffled.
"""

from __future__ import annotations

import math
import zlib
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.bin_completion import solve_bin_packing, bin_lower_bound_from_counts
from shelfcast.llm.strings import (
    StringBuffer,
    group_into_lists,
    lengths_to_offsets,
    ranges,
)
from shelfcast.llm.tokens import shared_encoder, resolve_tokenizer_path
from shelfcast.llm.workers import map_texts, struct_array
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
# Duplicates of a piece are numbered in batches of this size, which are distributed across tasks.
_COPIES_PER_RUN = 10_000
# Number of shards whose least-filled sequences are repacked together. Each contributes at most 1/N of its pieces.
_SHARDS_PER_MERGE = 8
_PACKED_SCHEMA = f"doc_id long, {_PIECE_SCHEMA}, sequence_id long, offset long, shard long, is_left_over boolean"


def _tokenize_and_split(
    texts: StringBuffer,
    tokenizer_json: str,
    max_tokens: int,
    end_id: int,
    with_ids: bool,
) -> pa.Array:
    ids, offsets = shared_encoder(tokenizer_json).encode(texts)
    ids, offsets = np.insert(ids, offsets[1:], end_id).astype(
        "<u4"
    ), offsets + np.arange(len(offsets))
    n_pieces = -(-np.diff(offsets) // max_tokens)
    doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
    piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
    bounds = np.append(
        0,
        offsets[doc_indices + 1]
        - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens,
    )
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": bounds[:-1] - offsets[doc_indices],
        "length": np.diff(bounds),
        "ids_crc32": np.array(
            [zlib.crc32(piece) for piece in np.split(ids, bounds[1:-1])], np.int64
        ),
    }
    if with_ids:
        fields["ids"] = pa.ListArray.from_arrays(
            bounds.astype(np.int32), ids.astype(np.int32)
        )
    return group_into_lists(struct_array(**fields), doc_indices, len(texts))


def split_into_pieces(
    documents: DataFrame,
    max_tokens: int = 2048,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Every piece of a split document except the first is full length. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length``, ``ids_crc32`` (over little-endian 32-bit ids) and, with
    ``with_ids``, ``ids``. Each row is a separate document regardless of its id; a null or empty text yields only
    ``end_id``.

    Args:
        tokenizer_path: Path to a byte-level BPE file in ``tokenizers`` format. Defaults to ``byte_bpe_50k.json``.
    """
    spark = documents.sparkSession
    path = Path(tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    pieces = map_texts(
        spark,
        lambda texts: _tokenize_and_split(
            texts, tokenizer_json.value, max_tokens, end_id, with_ids
        ),
        f"array<struct<{_PIECE_SCHEMA}{', ids array<int>' if with_ids else ''}>>",
    )
    # Every document has a piece. inline_outer only stops Spark from tokenizing twice to check for empty arrays.
    return documents.select(col("doc_id").cast("long"), inline_outer(pieces))


def assign_shards(pieces: DataFrame, n_shards: int) -> DataFrame:
    """Assign each piece a ``shard`` by hash. Duplicates are salted with a copy number so they distribute evenly."""
    piece_counts = materialize(
        pieces.groupBy(*_PIECE_COLUMNS).count(), "distinct-pieces"
    )
    batch_starts = expr(f"sequence(1L, count - 1, {_COPIES_PER_RUN}L)")
    batches = (
        piece_counts.filter("count > 1")
        .withColumn("first", explode(batch_starts))
        .repartition(*_PIECE_COLUMNS, "first")
    )
    copy_numbers = expr(f"sequence(first, least(first + {_COPIES_PER_RUN}, count) - 1)")
    originals = piece_counts.select(
        *_PIECE_COLUMNS, lit(None).cast("long").alias("copy")
    )
    salted = originals.unionByName(
        batches.select(*_PIECE_COLUMNS, explode(copy_numbers).alias("copy"))
    )
    shard = pmod(xxhash64(*_PIECE_COLUMNS, "copy"), lit(n_shards))
    return salted.select(*_PIECE_COLUMNS, shard.alias("shard"))


def _pack_shard(
    pieces: pa.Table,
    max_tokens: int,
    steps_per_piece: float,
    id_stride: int,
    max_leftover: int,
) -> pa.Table:
    """Pack one shard, never worsening its existing packing.

    The least-filled sequences, totaling at most ``max_leftover`` pieces, are flagged ``is_left_over``.
    """
    pieces = pieces.sort_by(
        [
            (name, "ascending")
            for name in ("length", "doc_id", "piece", "start", "ids_crc32")
        ]
    )
    lengths = pieces["length"].to_numpy()
    initial_bins = None
    if lengths[-1] > max_tokens:
        raise ValueError(
            f"a piece of {lengths[-1]} tokens does not fit into a sequence of {max_tokens}"
        )
    if "sequence_id" in pieces.column_names:
        previous_packing = pieces.group_by("sequence_id", use_threads=False).aggregate(
            [("length", "list")]
        )
        initial_bins = sorted(map(tuple, previous_packing["length_list"].to_pylist()))
    partial_lengths = lengths[lengths < max_tokens].tolist()
    bins = solve_bin_packing(
        partial_lengths,
        max_tokens,
        steps_per_piece * max(len(partial_lengths), 1000),
        initial_bins,
    )
    bins = sorted(bins, key=sum) + [(max_tokens,)] * (
        len(lengths) - len(partial_lengths)
    )
    packed_lengths = np.concatenate(bins)
    pieces_per_bin = list(map(len, bins))
    tokens_per_bin = np.array(list(map(sum, bins)))
    bin_indices = np.repeat(np.arange(len(bins)), pieces_per_bin)
    assignments = {
        "sequence_id": bin_indices * id_stride + pieces["shard"][0].as_py(),
        "offset": lengths_to_offsets(packed_lengths)[:-1]
        - lengths_to_offsets(tokens_per_bin)[bin_indices],
        "is_left_over": (
            (np.cumsum(pieces_per_bin) <= max_leftover) & (tokens_per_bin < max_tokens)
        )[bin_indices],
    }
    length_order = np.argsort(packed_lengths, kind="stable")
    columns = {name: pieces[name] for name in (*_PIECE_COLUMNS, "shard")}
    return pa.table(
        columns | {name: values[length_order] for name, values in assignments.items()}
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    *,
    shard_pieces: int = 10_000,
    steps_per_piece: int | None = 30,
) -> DataFrame:
    """Pack the output of ``split_into_pieces`` into as few sequences of at most ``max_tokens`` as the search finds.

    Returns one row per input piece, including duplicates, with its ``sequence_id`` and ``offset`` in that sequence.
    Offsets are contiguous, and the result is independent of input order and partitioning. Other columns are ignored
    regardless of their names, and empty input produces empty output. Use ``packing_gap`` to bound the optimality gap.

    Args:
        shard_pieces: Approximate number of pieces per shard.
        steps_per_piece: Search budget per piece. Once it is exhausted, the best packing found so far is used. If None,
            each shard is searched until its packing is proven optimal, which can take exponential time.
    """
    ship_package(pieces.sparkSession)
    pieces = materialize(pieces.select(*_PIECE_COLUMNS), "pieces")
    first_shard = 0
    n_shards = pieces.count() // shard_pieces + 1
    finalized = []
    # Shard ids are consecutive across rounds. Sequence ids equal their shard id modulo the stride, so never collide.
    pack_args = (
        max_tokens,
        math.inf if steps_per_piece is None else steps_per_piece,
        2 * n_shards,
    )

    def pack_shards(sharded: DataFrame) -> DataFrame:
        max_leftover = shard_pieces // _SHARDS_PER_MERGE
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: _pack_shard(shard, *pack_args, max_leftover), _PACKED_SCHEMA
        )

    packed = pack_shards(assign_shards(pieces, n_shards))
    while n_shards > 1:
        packed = materialize(packed, "packed")
        finalized.append(packed.filter("NOT is_left_over"))
        merged_shard = expr(
            f"{first_shard + n_shards} + (shard - {first_shard}) DIV {_SHARDS_PER_MERGE}"
        )
        first_shard = first_shard + n_shards
        n_shards = -(-n_shards // _SHARDS_PER_MERGE)
        packed = pack_shards(
            packed.filter("is_left_over").withColumn("shard", merged_shard)
        )
    return reduce(DataFrame.union, finalized, packed).drop("shard", "is_left_over")


def packing_gap(packed: DataFrame, max_tokens: int = 2048) -> tuple[int, int]:
    """Return the number of sequences used and a lower bound for any packing of the same pieces."""
    counts = np.zeros(max_tokens + 1, np.int64)
    n_sequences = 0
    length_counts = packed.groupBy("length").agg(
        count("*"), count_if(col("offset") == 0)
    )
    for length, n_pieces, n_sequence_starts in length_counts.collect():
        counts[length], n_sequences = n_pieces, n_sequences + n_sequence_starts
    return n_sequences, bin_lower_bound_from_counts(counts)


def build_training_sequences(
    documents: DataFrame, max_tokens: int = 2048, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed sequences: ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of their pieces."""
    pieces = materialize(
        split_into_pieces(
            documents, max_tokens, tokenizer_path=tokenizer_path, with_ids=True
        ),
        "ids",
    )
    join_key = struct(*_PIECE_COLUMNS).alias("key")
    assignments = pack_pieces(pieces, max_tokens).select(
        join_key, "sequence_id", "offset"
    )
    assigned_pieces = assignments.join(
        pieces.select(join_key, "ids").dropDuplicates(["key"]), "key"
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "key.doc_id", "ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
