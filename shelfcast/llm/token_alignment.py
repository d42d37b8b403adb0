"""Byte-level token alignment between two tokenizers, for transferring labels or logits from one to the other.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Token boundaries shared by both split a text into
*groups*, and two tokens are *linked* if their byte ranges overlap. Neither tokenizer merges across a word boundary, so
each distinct word in a block of texts is aligned only once. The texts are scanned once and never shuffled; their
links are spilled as compressed runs, which ``pair_runs`` aggregates over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    split,
    split_part,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.pair_runs import (
    ID_BITS,
    RUN_SCHEMA,
    count_pairs,
    spill_runs,
    sum_pair_counts,
)
from shelfcast.llm.piece_models import disable_dummy_prefix
from shelfcast.llm.strings import (
    SPACE,
    StringBuffer,
    group_into_lists,
    lengths_to_offsets,
    ranges,
)
from shelfcast.llm.tokens import WordCache, WordwiseEncoder, resolve_tokenizer_path
from shelfcast.llm.workers import CHUNK_BYTES, iter_chunks, struct_array, to_utf8_bytes
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# Each spilled row holds either a document or a run.
_SPILL_SCHEMA = f"block long, slot int, doc_id long, {' long, '.join(_SIZE_COLUMNS)} long, groups string, {RUN_SCHEMA}"
_LINKS_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a int, b int, start int, end int>>"


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer's JSON definition and a serialized SentencePiece model."""

    byte_level: str
    pieces: bytes

    @classmethod
    def from_files(
        cls, byte_level_path: str | None = None, pieces_path: str | None = None
    ) -> TokenizerPair:
        """By default, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
        return cls(
            Path(
                byte_level_path or resolve_tokenizer_path("byte_bpe_50k.json")
            ).read_text(encoding="utf-8"),
            Path(
                pieces_path or resolve_tokenizer_path("piece_bpe_32k.model")
            ).read_bytes(),
        )


class _PieceEncoder:
    """Encodes words, including their leading spaces, to the ids SentencePiece would assign them within a text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=disable_dummy_prefix(model))

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        def encode_uncached(words: pa.Array) -> pa.Array:
            texts = words.cast(pa.large_string()).to_pylist()
            return pa.array(
                processor.encode(texts, num_threads=1) if texts else [],
                pa.large_list(pa.uint32()),
            )

        self.tokens = StringBuffer.of(list(map(id_to_bytes, range(len(processor)))))
        self._memory = WordCache(encode_uncached)
        preserves_spaces = (
            b"".join(map(id_to_bytes, processor.encode("  a "))) == b"  a "
        )
        if not preserves_spaces or any(
            re.search(rb"[^ ] ", token) for token in self.tokens
        ):
            raise ValueError(
                "a SentencePiece model is needed that keeps all spaces and has no piece across words"
            )

    def encode(self, words: StringBuffer) -> tuple[np.ndarray, np.ndarray]:
        return self._memory.encode(words, words.offsets)


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch of words: token ids, token count per word and end byte offset per token."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


def _pretokenize_with_prefix_space(
    texts: StringBuffer,
) -> tuple[StringBuffer, np.ndarray]:
    """Prepend a space to non-empty texts and split them at boundaries common to both tokenizers.

    Returns the words and the index of each text's first word.
    """
    is_nonempty = texts.lengths > 0
    data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], SPACE)
    offsets = lengths_to_offsets(texts.lengths + is_nonempty)
    is_visible = (data > SPACE) & (data < 0x7F)
    is_space = data == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & is_visible[:-1]
    is_boundary[1:-2] |= is_space[1:-1] & ~is_space[:-2] & is_visible[2:]
    is_boundary[offsets] = True
    words = StringBuffer(data, np.flatnonzero(is_boundary))
    return words, np.searchsorted(words.offsets, offsets)


class _Aligner:
    def __init__(self, pair: TokenizerPair):
        self._encoders = WordwiseEncoder(
            pair.byte_level, plain_specials=True
        ), _PieceEncoder(pair.pieces)
        vocab_size = max(len(encoder.tokens) for encoder in self._encoders)
        if vocab_size > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")
        self._labels = StringBuffer.of(
            [
                f"{token_id}{sep}".encode()
                for token_id in range(vocab_size)
                for sep in ",|;"
            ]
        )

    def _tokenize(self, words: StringBuffer) -> tuple[_Tokens, _Tokens, np.ndarray]:
        """Return the tokens of the words that round-trip through both tokenizers, and a mask of those words."""
        encoded = [encoder.encode(words) for encoder in self._encoders]
        is_lossless = np.ones(len(words), bool)
        for encoder, (ids, offsets) in zip(self._encoders, encoded):
            decoded = encoder.tokens.take(ids).joined(offsets)
            is_lossless &= pc.equal(decoded.to_arrow(), words.to_arrow()).to_numpy(
                zero_copy_only=False
            )
        tokenizations = []
        for encoder, (ids, offsets) in zip(self._encoders, encoded):
            ids = ids[np.repeat(is_lossless, np.diff(offsets))].astype(np.int64)
            tokenizations.append(
                _Tokens(
                    ids,
                    np.diff(offsets) * is_lossless,
                    np.cumsum(encoder.tokens.lengths[ids]),
                )
            )
        return *tokenizations, is_lossless

    def _written_groups(
        self, a: _Tokens, b: _Tokens, is_boundary: np.ndarray
    ) -> StringBuffer:
        """Serialize each word's groups as ``a1,a2|b1;a3|b2,b3;``."""
        a_ends_group = is_boundary[a.ends]
        b_ends_group = is_boundary[b.ends]
        sort_keys = np.concatenate(
            [
                2 * lengths_to_offsets(a_ends_group)[:-1],
                2 * lengths_to_offsets(b_ends_group)[:-1] + 1,
            ]
        )
        label_ids = np.concatenate(
            [3 * a.ids + a_ends_group, 3 * b.ids + 2 * b_ends_group]
        )
        return self._labels.take(
            label_ids[np.argsort(sort_keys, kind="stable")]
        ).joined(lengths_to_offsets(a.counts + b.counts))

    def _aligned_words(
        self, texts: StringBuffer
    ) -> tuple[_Tokens, _Tokens, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct words' tokens and lengths, the texts as word ids, and each text's offset into those ids.

        A text is treated as empty unless all of its words round-trip through both tokenizers.
        """
        words, offsets = _pretokenize_with_prefix_space(texts)
        distinct_words, word_ids = words.distinct()
        a, b, is_lossless = self._tokenize(distinct_words)
        is_aligned = np.diff(lengths_to_offsets(~is_lossless[word_ids])[offsets]) == 0
        word_ids = word_ids[np.repeat(is_aligned, np.diff(offsets))]
        offsets = lengths_to_offsets(np.diff(offsets) * is_aligned)
        return a, b, distinct_words.lengths * is_lossless, word_ids, offsets

    def link(self, texts: StringBuffer) -> dict[str, pa.Array]:
        """Return each text's token ids from both tokenizers and the links between them."""
        *tokenizations, word_lengths, word_ids, text_offsets = self._aligned_words(
            texts
        )
        columns, token_ends, token_offsets = {}, {}, {}
        for side, tokens, encoder in zip("ab", tokenizations, self._encoders):
            counts = tokens.counts[word_ids]
            ids = tokens.ids[
                ranges(lengths_to_offsets(tokens.counts)[word_ids], counts)
            ]
            token_ends[side], token_offsets[side] = (
                np.cumsum(encoder.tokens.lengths[ids]),
                lengths_to_offsets(counts)[text_offsets],
            )
            columns[f"{side}_ids"] = pa.ListArray.from_arrays(
                token_offsets[side].astype(np.int32), ids.astype(np.int32)
            )
        boundaries = np.append(0, np.union1d(*token_ends.values()))
        text_starts = lengths_to_offsets(word_lengths[word_ids])[text_offsets]
        text_indices = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
        fields = {
            side: np.searchsorted(token_ends[side], boundaries[1:])
            - token_offsets[side][text_indices]
            for side in "ab"
        }
        content_starts = text_starts[text_indices] + 1
        fields |= {
            "start": np.maximum(boundaries[:-1] - content_starts, 0),
            "end": boundaries[1:] - content_starts,
        }
        links = struct_array(
            **{name: values.astype(np.int32) for name, values in fields.items()}
        )
        return columns | {"links": group_into_lists(links, text_indices, len(texts))}

    def align(self, texts: StringBuffer, radix_bits: int) -> tuple[dict, list[dict]]:
        """Align a block of texts and return the per-text columns and the block's runs."""
        a, b, word_lengths, word_ids, text_offsets = self._aligned_words(texts)

        # The span between adjacent token ends, from either tokenizer, overlaps exactly one token of each: one link.
        word_offsets = lengths_to_offsets(word_lengths)
        is_a_end, is_b_end = np.zeros((2, word_offsets[-1] + 1), bool)
        is_a_end[a.ends] = is_b_end[b.ends] = True
        link_ends = np.flatnonzero(is_a_end | is_b_end)
        is_boundary = is_a_end & is_b_end
        pair_keys = (
            a.ids[lengths_to_offsets(is_a_end[link_ends])[:-1]] << ID_BITS
            | b.ids[lengths_to_offsets(is_b_end[link_ends])[:-1]]
        )
        link_offsets = np.searchsorted(link_ends, word_offsets, "right")
        n_groups = np.diff(
            np.searchsorted(np.flatnonzero(is_boundary), word_offsets, "right")
        )

        word_sizes = (a.counts, b.counts, n_groups, np.diff(link_offsets))
        columns = {
            name: np.diff(lengths_to_offsets(sizes[word_ids])[text_offsets])
            for name, sizes in zip(_SIZE_COLUMNS, word_sizes)
        }
        groups = (
            self._written_groups(a, b, is_boundary).take(word_ids).joined(text_offsets)
        )
        columns["groups"] = pc.ascii_rtrim(
            groups.to_arrow().view(pa.large_string()), ";"
        ).cast(pa.string())

        pairs, pair_indices = np.unique(pair_keys, return_inverse=True)
        occurrences = pair_indices[
            ranges(link_offsets[word_ids], word_sizes[-1][word_ids])
        ]
        slots = np.repeat(np.arange(len(texts)), columns["n_links"])
        return columns, spill_runs(pairs, occurrences, slots, len(texts), radix_bits)


@lru_cache(maxsize=1)
def _get_aligner(pair: TokenizerPair) -> _Aligner:
    """Return the per-process aligner, so tasks on the same worker share its word caches."""
    return _Aligner(pair)


def _align_and_spill(
    documents: DataFrame, pair: TokenizerPair, block_bytes: int, radix_bits: int
) -> DataFrame:
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_pair = spark.sparkContext.broadcast(pair)
    schema = to_arrow_schema(StructType.fromDDL(_SPILL_SCHEMA))

    def spill_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            iter_chunks(partition, "text", block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            columns, runs = _get_aligner(broadcast_pair.value).align(
                StringBuffer.of(batch["text"]), radix_bits
            )
            columns |= {
                "block": np.full(len(batch), block_id),
                "slot": np.arange(len(batch)),
                "doc_id": batch["doc_id"],
            }
            null_columns = {
                field.name: pa.nulls(len(batch), field.type) for field in schema
            }
            yield pa.record_batch(null_columns | columns, schema=schema)
            yield pa.RecordBatch.from_pylist(
                [{"block": block_id, **run} for run in runs], schema
            )

    return documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(spill_partition, _SPILL_SCHEMA)


def _select_runs(spilled_df: DataFrame) -> DataFrame:
    return spilled_df.where("radix IS NOT NULL").select(
        "block", *StructType.fromDDL(RUN_SCHEMA).names
    )


def parsed_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(split_part(group, lit("|"), lit(side)), ",").cast("array<int>")
            for side in (1, 2)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def align_tokenizers(
    documents: DataFrame,
    pair: TokenizerPair,
    groups_as: Callable[[Column], Column] = parsed_groups,
    *,
    block_bytes: int = CHUNK_BYTES // 2,
    radix_bits: int = 4,
    fan_in: int = 64,
) -> DataFrame:
    """Align both tokenizations of each space-prefixed text and score its links by corpus frequency.

    Returns one row per input row, regardless of its id: ``doc_id``, the token counts ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``. An id pair's count is the number of rows in
    which it is linked, including duplicate rows. ``count_sum`` sums these counts over a row's links, and ``n_best``
    is the number of its links that have the highest count for their A id, including ties.

    Special token strings are treated as plain text. A text that is null, empty or does not round-trip through both
    tokenizers gets no tokens and zero counts. A long text is aligned unsplit, in its own block. Other columns are
    ignored regardless of their names, and empty input produces empty output.

    Args:
        groups_as: Transforms the serialized groups column, whose values look like ``a1,a2|b1;a3|b2,b3`` or are empty.
        block_bytes: Bytes of text a task aligns at a time. Like the next two options, it does not affect the result.
        radix_bits: Each block's records are partitioned into ``2 ** radix_bits`` runs.
        fan_in: Approximate number of runs merged per task.
    """
    spilled_df = _align_and_spill(documents, pair, block_bytes, radix_bits).withColumn(
        "groups", groups_as(col("groups"))
    )
    spilled_df = materialize(spilled_df, "alignment-runs")
    aligned_df = spilled_df.where("slot IS NOT NULL").join(
        sum_pair_counts(_select_runs(spilled_df), fan_in), ["block", "slot"], "left"
    )
    sum_cols = (zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    return aligned_df.select("doc_id", *_SIZE_COLUMNS, *sum_cols, "groups")


def count_linked_pairs(
    documents: DataFrame,
    pair: TokenizerPair,
    *,
    block_bytes: int = CHUNK_BYTES // 2,
    radix_bits: int = 4,
    fan_in: int = 64,
) -> DataFrame:
    """Build the vocabulary mapping observed in the corpus, with one row per linked id pair.

    ``holders`` is the number of rows that link ``a`` with ``b``, and ``is_best`` flags the pairs with the highest such
    count for their ``a``, including ties. Edge-case texts, duplicate rows, other columns and the three tuning options
    are handled as in ``align_tokenizers``. The result is empty if there are no links.
    """
    runs_df = materialize(
        _select_runs(_align_and_spill(documents, pair, block_bytes, radix_bits)),
        "alignment-runs",
    )
    return count_pairs(runs_df, fan_in)


def link_tokens(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Compute token-level links for transferring per-token labels or losses between the tokenizers.

    Returns one row per input row: ``doc_id``, ``a_ids``, ``b_ids`` and ``links`` in text order. A link holds the
    zero-based positions ``a`` and ``b`` of its two tokens and their shared byte range ``[start, end)``, which
    excludes the prefix space. Edge-case texts, duplicate rows and other columns are handled as in
    ``align_tokenizers``; texts without tokens get empty lists. No shuffle is required.
    """
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_pair = spark.sparkContext.broadcast(pair)

    def link_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(partition, "text", CHUNK_BYTES // 2):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_get_aligner(broadcast_pair.value).link(
                        StringBuffer.of(batch["text"])
                    ),
                }
            )

    return documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(link_partition, _LINKS_SCHEMA)
