"""Byte-level BPE encoding and decoding from a rank file, backed by a SentencePiece model.

Each token's bytes are mapped to the byte-level alphabet and stored as a piece whose score is its negated rank.
SentencePiece then merges the lowest-ranked adjacent pair first, leftmost on ties, matching rank file semantics.
Texts are pre-tokenized with a regex and each pre-token is encoded independently. Decoding maps pieces back to bytes.

Only the model, whose size is proportional to the vocabulary, is broadcast. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelfcast.llm.piece_models import build_bpe_model
from shelfcast.llm.strings import StringBuffer, lengths_to_offsets
from shelfcast.llm.tokens import (
    WordCache,
    pretokenize,
    from_letters,
    bytes_to_unicode,
    resolve_tokenizer_path,
)
from shelfcast.llm.workers import CHUNK_BYTES, iter_chunks, to_utf8_bytes
from shelfcast.shipping import ship_package

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""Pre-tokenization regex used by the public 50,000-token vocabularies."""

# Scores are 32-bit floats, which represent integers exactly only up to this value.
_MAX_RANK = 1 << 24


@dataclass(frozen=True)
class ByteBpe:
    """A vocabulary stored as a serialized SentencePiece ``model``, where piece ``n`` maps to token id ``ranks[n]``."""

    model: bytes
    ranks: tuple[int, ...]
    pattern: str = SPLIT_PATTERN
    specials: tuple[tuple[str, int], ...] = ()

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build a vocabulary from token ranks, used as ids. Ranks may have gaps, but all 256 bytes must have one."""
        tokens = sorted(filter(None, ranks), key=ranks.get)
        token_ids = tuple(ranks[token] for token in tokens)
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary has no token for the byte {missing[0]:#04x}"
            )
        if (
            len(set(token_ids)) < len(token_ids)
            or not 0 <= token_ids[0] <= token_ids[-1] <= _MAX_RANK
        ):
            raise ValueError(f"ranks must be distinct numbers from 0 to {_MAX_RANK}")
        return cls(
            build_bpe_model(
                (bytes_to_unicode(token), -ranks[token]) for token in tokens
            ),
            token_ids,
            pattern,
        )

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """From lines that each hold a token in Base64 and its rank; ``byte_bpe_multi_50k.tiktoken`` by default."""
        lines = (
            Path(path or resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def with_specials(self, ids: Mapping[str, int]) -> ByteBpe:
        """Return a copy with special tokens, such as the separator in packed sequences, assigned to unused ids.

        Special tokens are decode-only. Their strings are encoded as ordinary text, so a document cannot inject one.
        """
        unused_ids = set(ids.values()) - set(self.ranks)
        if len(unused_ids) < len(ids) or not all(
            0 <= token_id <= _MAX_RANK for token_id in unused_ids
        ):
            raise ValueError(
                f"special tokens need distinct ids from 0 to {_MAX_RANK} that no other token has"
            )
        return replace(self, specials=tuple(ids.items()))


class Codec:
    """Per-process encoder and decoder for a ``ByteBpe`` vocabulary."""

    def __init__(self, bpe: ByteBpe):
        self._processor = SentencePieceProcessor(model_proto=bpe.model)
        self._splitter = Split(Regex(bpe.pattern), "removed", invert=True)
        self._splits_at_words = bpe.pattern == SPLIT_PATTERN
        pieces = self._processor.id_to_piece(list(range(len(bpe.ranks))))
        self._piece_numbers = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        specials = dict(bpe.specials)
        self._tokens = StringBuffer.of(
            [*map(from_letters, pieces), *map(str.encode, specials)]
        )
        self._ranks = np.array([*bpe.ranks, *specials.values()], np.uint32)
        self._memory = WordCache(self._encode_new)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        matches = list(
            map(
                self._splitter.pre_tokenize_str,
                words.cast(pa.large_string()).to_pylist(),
            )
        )
        pre_tokens = [
            bytes_to_unicode(match.encode())
            for word_matches in matches
            for match, _ in word_matches
        ]
        merged = self._processor.encode(pre_tokens, num_threads=1) if pre_tokens else []
        # A pre-token found in the vocabulary is encoded as that token, even if no merge sequence produces it.
        exact_ids = map(self._piece_numbers.get, pre_tokens)
        pieces = pa.array(
            [
                ids if exact_id is None else [exact_id]
                for exact_id, ids in zip(exact_ids, merged)
            ],
            pa.large_list(pa.int32()),
        )
        word_offsets = pieces.offsets.to_numpy()[
            lengths_to_offsets(list(map(len, matches)))
        ]
        return pa.LargeListArray.from_arrays(
            word_offsets, self._ranks[pieces.values.to_numpy()]
        )

    def encode(self, texts: StringBuffer) -> pa.Array:
        """Encode each text to token ids. The default pattern never matches across words, so words are cached."""
        ids, offsets = self._memory.encode(
            pretokenize(texts) if self._splits_at_words else texts, texts.offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _pieces(self, id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece indices for the token id lists, along with the list offsets."""
        ids = pc.list_flatten(id_lists)
        pieces = pc.index_in(ids, pa.array(self._ranks, ids.type))
        if pieces.null_count:
            raise ValueError(
                f"the vocabulary has no id {ids.filter(pieces.is_null())[0]}"
            )
        return pieces.to_numpy(), lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        pieces, list_offsets = self._pieces(id_lists)
        return (
            self._tokens.take(pieces).joined(list_offsets).to_arrow().cast(pa.binary())
        )

    def ends(self, id_lists: pa.Array) -> pa.Array:
        """Return each token's end offset within the decoded bytes of its list."""
        pieces, list_offsets = self._pieces(id_lists)
        byte_offsets = lengths_to_offsets(self._tokens.lengths[pieces])
        ends = byte_offsets[1:] - np.repeat(
            byte_offsets[list_offsets[:-1]], np.diff(list_offsets)
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ends.astype(np.int32)
        )


@lru_cache(maxsize=1)
def _get_codec(bpe: ByteBpe) -> Codec:
    """Return the process-wide codec, so tasks on the same worker share its word cache."""
    return Codec(bpe)


def encode_documents(
    documents: DataFrame, bpe: ByteBpe, *, ends: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize documents without truncation, returning ``doc_id`` and ``ids`` for every input row, regardless of id.

    Special tokens are never emitted; their strings are encoded as ordinary text. Null or empty text yields no ids,
    invalid UTF-8 is treated as U+FFFD, and text the pattern does not match is dropped. Duplicate rows get identical
    results, other columns are ignored regardless of name, and empty input produces empty output.

    Args:
        ends: Add ``ends``, each token's end offset in the decoded bytes, for mapping byte spans to tokens.
        decoded: Add the ``decode_documents`` output, for verifying a lossless round trip. Decoding runs in the
            same Python worker, so a task holds one copy of the vocabulary instead of two.
    """
    spark = documents.sparkSession
    ship_package(spark)
    bpe_broadcast = spark.sparkContext.broadcast(bpe)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            codec = _get_codec(bpe_broadcast.value)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": codec.encode(StringBuffer.of(batch["text"])),
            }
            if ends:
                columns["ends"] = codec.ends(columns["ids"])
            if decoded:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    texts_df = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    extra_fields = (", ends array<int>" if ends else "") + (
        ", decoded binary" if decoded else ""
    )
    return texts_df.mapInArrow(
        encode_partition, f"doc_id long, ids array<int>{extra_fields}"
    )


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes for every input row.

    The output is binary because a token sequence may end mid-character. A null or empty list decodes to empty
    bytes. An id that is null, or is neither a rank nor a special token, fails the job. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = encoded_df.sparkSession
    ship_package(spark)
    bpe_broadcast = spark.sparkContext.broadcast(bpe)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "ids", CHUNK_BYTES // 4):
            yield batch.append_column(
                "decoded", _get_codec(bpe_broadcast.value).decode(batch["ids"])
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        decode_partition, "doc_id long, ids array<int>, decoded binary"
    )
