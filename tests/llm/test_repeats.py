"""Tests for suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import random
import re
import zlib
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import repeats
from shelfcast.llm.difference_cover import find_repeat_positions, suffix_array
from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.repeats import assign_blocks, remove_duplicate_substrings
from shelfcast.llm.strings import StringBuffer
from shelfcast.llm.suffix_ranks import rank_suffixes
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    id_sort_key,
    generate_text,
)


def corpus_order(row):
    doc_id, data = row
    return (
        id_sort_key(doc_id),
        zlib.crc32((b"" if doc_id is None else b"%d" % doc_id) + data),
        data,
    )


def reference_repeats(rows, length):
    seen, results = set(), []
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(encoded, key=corpus_order):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def removed(spark, rows, length, **settings):
    result_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), length, **settings
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=70), st.sampled_from([1, 2**40]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_ignores_substrings_spanning_document_boundaries():
    assert find_repeat_positions(
        StringBuffer.of([b"xab", b"cab", b"abc", b"abcabc"]), 3
    ).tolist() == [9, 11, 12]


def test_removes_duplicate_at_min_length_and_keeps_shorter_one(spark):
    passage = generate_text("passage", 60)
    rows = [(3, f"<{passage[:100]}>"), (2, f"[{passage[150:249]}]"), (1, passage)]
    assert [row[2] for row in removed(spark, rows, 100)] == [[], [], [(1, 101)]]


@pytest.mark.parametrize(
    "length, max_anchor_count", [(2, 5), (12, 10_000), (12, 3), (30, 1)]
)
def test_matches_reference_across_blocks_and_with_skewed_anchors(
    spark, length, max_anchor_count
):
    rng = random.Random(length)
    parts = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(25)] + [
        "ab" * 30,
        "b" * 50,
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 6))))
        for doc_id in range(120)
    ]
    actual = removed(
        spark, rows, length, block_bytes=1500, max_anchor_count=max_anchor_count
    )
    assert actual == reference_repeats(rows, length)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "only null", "empty"]
)
def test_edge_cases_match_reference(spark, rows):
    assert removed(spark, rows, 100, block_bytes=100_000) == reference_repeats(
        rows, 100
    )


def test_duplicate_and_null_ids_are_balanced_across_blocks_and_keep_order(spark):
    rows = [
        ((7, None)[n % 2], f"{generate_text(n, 10)} {generate_text(n % 15, 30)}")
        for n in range(400)
    ]
    block_counts = (
        assign_blocks(make_documents_df(spark, rows), 10)
        .groupBy("block")
        .count()
        .collect()
    )
    assert sorted(row.block for row in block_counts) == list(range(10))
    assert max(row["count"] for row in block_counts) < 70
    assert removed(spark, rows, 100, block_bytes=9000) == reference_repeats(rows, 100)


def test_distributed_suffix_ranks_match_naive_sort_to_given_depth(spark):
    def check_ranks(n, depth):
        symbols = random.Random(n).choices([1, 2], [4, 1], k=n)
        ranks = dict(
            rank_suffixes(
                create_small_df(spark, enumerate(symbols), "i long, s long"), n, depth
            ).collect()
        )
        prefixes = [symbols[start : start + depth] for start in range(n)]
        assert all(
            ranks[i] < ranks[j]
            for i in range(n)
            for j in range(n)
            if prefixes[i] < prefixes[j]
        )
        assert depth < n or sorted(ranks.values()) == list(range(1, n + 1))

    run_concurrently(
        spark,
        (partial(check_ranks, *args) for args in [(1, 1), (22, 22), (200, 7), (99, 3)]),
    )


def test_global_suffix_array_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_RANKS_AT_ONCE", 64)
    rows = [
        *EDGE_CASE_ROWS[:-2],
        *(
            (20 + n, f"{generate_text(n, 3)} {'ab' * n} {generate_text(n % 4, 5)}")
            for n in range(30)
        ),
    ]
    jobs = (
        partial(removed, spark, input_rows, 20, block_bytes=1500, one_array=True)
        for input_rows in (rows, [])
    )
    assert run_concurrently(spark, jobs) == [reference_repeats(rows, 20), []]


def test_documents_are_shuffled_once(spark, sample_dir, capsys):
    result_df = repeated_passages(spark, sample_dir)
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    assert sort_rows(repeated_passages(spark, sample_dir)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_repeats(sample_rows, 100)
    )
