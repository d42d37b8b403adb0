"""Tests for tokenization (against the reference tokenizer), bin completion (against brute force) and sequence packing."""

import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import tokens
from shelfcast.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    bin_lower_bound,
)
from shelfcast.llm.packing import (
    split_into_pieces,
    assign_shards,
    pack_pieces,
    packing_gap,
    build_training_sequences,
)
from shelfcast.llm.queries import packed_pieces
from shelfcast.llm.strings import StringBuffer
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "a",
    "the",
    "É",
    "文",
    "🙂",
    "'s",
    "'",
    "12",
    ".",
    "<|endoftext|>",
]


@cache
def definition(name="byte_bpe_50k.json"):
    return Path(tokens.resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def tokenizer():
    return Tokenizer.from_str(definition())


def plain_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def tokenize_by_word(texts):
    ids, offsets = tokens.shared_encoder(definition()).encode(
        StringBuffer.of([text.encode() for text in texts])
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_chunks(rows):
    for doc_id, text in rows:
        ids = plain_ids(text) + [0]
        ends = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4")
            )


def optimal_bin_count(sizes, capacity, residuals=()):
    if not sizes:
        return len(residuals)
    options = {
        tuple(sorted((*residuals[:i], residual - sizes[0], *residuals[i + 1 :])))
        for i, residual in enumerate(residuals)
    }
    options.add((*residuals, capacity - sizes[0]))
    return min(
        optimal_bin_count(sizes[1:], capacity, option)
        for option in options
        if min(option) >= 0
    )


def assert_valid_packing(packed_rows, rows):
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        reference_chunks(rows)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 2048


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    assert tokenize_by_word(texts) == list(map(plain_ids, texts))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    for seed in range(4):
        assert tokenize_by_word([generate_text(seed, 1500)]) == [
            plain_ids(generate_text(seed, 1500))
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.WordwiseEncoder(definition("word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(5, 14), max_size=8))
def test_bin_completion_is_optimal(sizes):
    bins = solve_bin_packing(sizes, 30, 10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == optimal_bin_count(sizes, 30)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(solve_bin_packing(sizes, 100, 1000)),
    ) == (11, 9)
    assert solve_bin_packing(sizes, 100, 3) == best_fit_decreasing(sizes, 100)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(30 + extra, " a" * (2046 + extra)) for extra in range(3)], []],
    ids=["odd", "empty"],
)
def test_packs_edge_cases_across_multiple_shards(spark, rows):
    assert_valid_packing(
        pack_pieces(
            split_into_pieces(make_documents_df(spark, rows)), shard_pieces=40
        ).collect(),
        rows,
    )


def make_chunks_df(spark, lengths):
    return make_documents_df(
        spark, list(enumerate(lengths)), "doc_id long, length long"
    ).selectExpr("doc_id", "0 AS piece", "0L AS start", "length", "1L AS ids_crc32")


def test_repacks_underfilled_sequences_across_shards(spark):
    pieces_df = make_chunks_df(spark, [512] * 2000)
    packed_df = pack_pieces(pieces_df, shard_pieces=100)
    assert packing_gap(packed_df) == (500, 500)
    assert sort_rows(packed_df.select(*pieces_df.columns)) == sort_rows(pieces_df)
    assert packed_df.select("sequence_id", "offset").distinct().count() == 2000


def test_packing_gap_is_positive_at_step_limit_and_zero_without_limit(spark):
    pieces_df = make_chunks_df(spark, [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12)
    gaps = [
        packing_gap(pack_pieces(pieces_df, 100, steps_per_piece=steps), 100)
        for steps in (0, None)
    ]
    assert gaps == [(11, 9), (9, 9)]


def test_training_sequences_contain_every_document_intact(spark):
    rows = [(n % 30, generate_text(n % 30, 10 + n % 30)) for n in range(33)]
    decoded_rows = []
    for row in build_training_sequences(make_documents_df(spark, rows), 256).collect():
        assert len(row.ids) <= 256
        parts = np.split(row.ids, row.offsets[1:])
        decoded_rows += [
            (doc_id, tokenizer().decode(ids[:-1]))
            for doc_id, ids in zip(row.doc_ids, parts)
        ]
    assert sort_rows(decoded_rows) == sort_rows(rows)


def test_query_reaches_lower_bound_on_sample_data(spark, sample_dir, sample_rows):
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert_valid_packing(packed_rows, sample_rows)
    assert len({row.sequence_id for row in packed_rows}) == bin_lower_bound(
        [row.length for row in packed_rows], 2048
    )


def test_duplicate_pieces_are_sharded_evenly_and_all_packed(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "if(id < 20002, NULL, id) AS doc_id",
        "0 AS piece",
        "0L AS start",
        "512L AS length",
        "1L AS ids_crc32",
    )
    shard_sizes = [
        row["count"]
        for row in assign_shards(pieces_df, 10).groupBy("shard").count().collect()
    ]
    assert len(shard_sizes) == 10 and max(shard_sizes) < 3300
    packed_rows = pack_pieces(pieces_df, shard_pieces=3001).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(pieces_df)
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 30_000
    assert len({row.sequence_id for row in packed_rows}) < 7500 + 10
