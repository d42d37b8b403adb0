"""Tests for cross-tokenizer alignment against a plain Python reference that encodes whole texts and compares spans."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import pair_runs
from shelfcast.llm.pair_runs import (
    ID_BITS,
    RUN_SCHEMA,
    merge_runs,
    count_pairs,
    spill_runs,
    unpack,
)
from shelfcast.llm.piece_models import build_bpe_model
from shelfcast.llm.queries import tokenizer_alignments
from shelfcast.llm.token_alignment import (
    TokenizerPair,
    align_tokenizers,
    count_linked_pairs,
    link_tokens,
)
from shelfcast.llm.tokens import from_letters, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


def tokenize_with_byte_mapping(text):
    """Return the token IDs from both tokenizers and, for each byte, the indices of the two tokens that contain it."""
    byte_tokenizer, sp_tokenizer = libraries()

    def piece_to_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    ids_a = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids
    ids_b = sp_tokenizer.encode(text)
    token_bytes = [
        from_letters(byte_tokenizer.id_to_token(token_id)) for token_id in ids_a
    ], list(map(piece_to_bytes, ids_b))
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], [], []
    return (
        ids_a,
        ids_b,
        list(
            zip(
                *(
                    [n for n, token in enumerate(side) for _ in token]
                    for side in token_bytes
                )
            )
        ),
    )


def align_tokens(text):
    """Return the alignment groups of a text and the ID pairs of its overlapping tokens (links)."""
    ids_a, ids_b, byte_to_tokens = tokenize_with_byte_mapping(text)
    overlaps = sorted(set(byte_to_tokens))
    groups = []
    for (prev_i, prev_j), (i, j) in zip([(-1, -1), *overlaps], overlaps):
        if i > prev_i and j > prev_j:
            groups.append(([], []))
        groups[-1][0].extend(ids_a[prev_i + 1 : i + 1])
        groups[-1][1].extend(ids_b[prev_j + 1 : j + 1])
    return groups, [(ids_a[i], ids_b[j]) for i, j in overlaps]


def reference_alignment_stats(rows, transform_groups=lambda serialized: serialized):
    alignments = [(doc_id, *align_tokens(text or "")) for doc_id, text in rows]
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return sort_rows(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            transform_groups(
                ";".join(
                    "|".join(",".join(map(str, side)) for side in group)
                    for group in groups
                )
            ),
        )
        for doc_id, groups, links in alignments
    )


def test_merge_runs_counts_documents_and_flags_tied_maxima_across_frames(monkeypatch):
    monkeypatch.setattr(pair_runs, "_FRAME_NUMBERS", 7)
    rng, runs, counts = np.random.default_rng(0), [], Counter()
    for _ in range(5):
        a, b, doc_indices = (rng.integers(limit, size=300) for limit in (9, 9, 6))
        packed_pairs = a << ID_BITS | b
        runs += spill_runs(
            *np.unique(packed_pairs, return_inverse=True), doc_indices, 6, radix_bits=0
        )
        counts.update(
            pair for pair, _ in set(zip(packed_pairs.tolist(), doc_indices.tolist()))
        )
    merged = merge_runs(pa.Table.from_pylist([run | {"parent": 0} for run in runs]))
    deltas, doc_counts, is_best = (
        unpack(merged[name][0]).tolist() for name in ("pairs", "holders", "is_best")
    )
    assert list(zip(np.cumsum(deltas).tolist(), doc_counts)) == sorted(counts.items())
    max_counts = {
        a: max(n for pair, n in counts.items() if pair >> ID_BITS == a)
        for a in range(9)
    }
    assert (
        is_best
        == [n == max_counts[pair >> ID_BITS] for pair, n in sorted(counts.items())]
        and sum(is_best) > 9
    )


def test_alignment_groups_match_known_example(spark):
    byte_tokenizer, sp_tokenizer = libraries()
    (row,) = align_tokenizers(
        make_documents_df(spark, [(1, "the 2024")]), TokenizerPair.from_files()
    ).collect()
    group_tokens = [
        (
            list(map(byte_tokenizer.id_to_token, group.a)),
            sp_tokenizer.id_to_piece(group.b),
        )
        for group in row.groups
    ]
    assert group_tokens == [
        (["Ġthe"], ["▁the"]),
        (["Ġ2024"], ["▁", "2", "0", "2", "4"]),
    ]
    assert row[:-1] == (1, 2, 6, 2, 6, 6, 6)


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 900, "radix_bits": 2, "fan_in": 3}]
)
def test_edge_cases_and_whitespace_match_reference_across_block_sizes_and_merge_depths(
    spark, sizes
):
    rng = random.Random(0)
    fragments = [
        *"ab's 1.\n\t\r\x00\x85\xa0 é文🙂",
        "  ",
        " ",
        "the",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a mark▁inside"),
        (11, " " * 40),
        (12, generate_text("other", 80, "ru")),
    ]
    rows += [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(400)
    ]
    actual_df = align_tokenizers(
        make_documents_df(spark, rows),
        TokenizerPair.from_files(),
        lambda serialized: serialized,
        **sizes,
    )
    assert sort_rows(actual_df) == reference_alignment_stats(rows)


def test_count_linked_pairs_counts_documents_per_pair(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a mark▁inside"),
        (11, generate_text("other", 80, "ru")),
    ]
    tokenizer_pair = TokenizerPair.from_files()
    counts = Counter(
        link for _, text in rows for link in set(align_tokens(text or "")[1])
    )
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    actual_df = count_linked_pairs(
        make_documents_df(spark, rows),
        tokenizer_pair,
        block_bytes=900,
        radix_bits=2,
        fan_in=3,
    )
    assert sort_rows(actual_df) == sort_rows(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    )
    for unlinked_rows in ([], [(1, None), (2, ""), (3, "▁")]):
        assert (
            count_linked_pairs(
                make_documents_df(spark, unlinked_rows), tokenizer_pair
            ).count()
            == 0
        )


def test_count_pairs_handles_multi_frame_runs(spark):
    ids = np.arange(40_000)
    (run,) = spill_runs(ids // 2 << ID_BITS | ids, ids, 0 * ids, 1, radix_bits=0)
    runs_df = spark.createDataFrame(
        [run | {"block": block} for block in range(3)], f"block long, {RUN_SCHEMA}"
    )
    assert sort_rows(count_pairs(runs_df, fan_in=4)) == sort_rows(
        (n // 2, n, 3, True) for n in range(40_000)
    )


def test_link_tokens_maps_each_byte_to_its_token_pair(spark):
    def build_expected_row(doc_id, text):
        ids_a, ids_b, byte_to_tokens = tokenize_with_byte_mapping(text or "")
        links, end = [], -1
        for token_indices, overlap in groupby(byte_to_tokens):
            start, end = max(end, 0), end + len(list(overlap))
            links.append((*token_indices, start, end))
        return doc_id, ids_a, ids_b, links

    tokenizer_pair = TokenizerPair.from_files()
    for rows in (
        [*EDGE_CASE_ROWS, (10, "a mark▁inside"), (11, "2024 文🙂\n\n  x")],
        [(1, None), (2, "▁")],
        [],
    ):
        actual = link_tokens(make_documents_df(spark, rows), tokenizer_pair).collect()
        assert sort_rows(
            (*row[:3], list(map(tuple, row.links))) for row in actual
        ) == sort_rows(build_expected_row(*row) for row in rows)


def test_handles_empty_input_and_documents_without_tokens(spark):
    tokenizer_pair = TokenizerPair.from_files()
    assert align_tokenizers(make_documents_df(spark, []), tokenizer_pair).count() == 0
    actual_df = align_tokenizers(
        make_documents_df(spark, [(1, None), (2, ""), (3, "▁")]), tokenizer_pair
    )
    assert sort_rows(actual_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, []) for doc_id in (1, 2, 3)
    ]


def test_rejects_model_with_pieces_spanning_word_boundaries(spark):
    tokenizer_pair = TokenizerPair(
        TokenizerPair.from_files().byte_level,
        build_bpe_model([("a", 0), (" ", 0), ("a a", 0)]),
    )
    with pytest.raises(Exception, match="no piece across words"):
        align_tokenizers(make_documents_df(spark, [(1, "a a")]), tokenizer_pair)


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    expected = reference_alignment_stats(
        sample_rows,
        lambda serialized: serialized and sha256(serialized.encode()).hexdigest(),
    )
    assert sort_rows(tokenizer_alignments(spark, sample_dir)) == expected
