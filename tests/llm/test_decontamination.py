"""Tests for multi-pattern search and benchmark overlap detection against brute-force references."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from shelfcast.llm.decontamination import drop_contaminated, find_benchmark_overlap
from shelfcast.llm.queries import benchmark_overlap, read_table
from shelfcast.llm.wu_manber import WuManber
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text

ITEM_SCHEMA = "item_id long, text string"


def extract_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_decontamination(rows, items):
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = extract_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_wu_manber_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 6, 3000)
    patterns = np.unique(
        [text[start : start + length] for start in (0, 250, 255, 256, 3000 - length)],
        axis=0,
    )
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).find(text))) == list(map(tuple, expected))


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_edge_cases_match_reference_across_block_sizes(spark, block_bytes):
    item_words = generate_text("item", 25).split()
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, " ".join(item_words[3:16])),
        (2, "Only THREE words"),
        (3, None),
        (4, "?!"),
        (None, generate_text("no id", 60)),
        (5, "文字"),
    ]
    rows = EDGE_CASE_ROWS + [
        (
            20,
            f"{generate_text(1, 7)} {'--'.join(item_words[2:14]).upper()} {generate_text(2, 7)}",
        ),
        (21, " ".join(item_words[:9])),
        (22, " ".join(item_words[9:18])),
        (23, "only three words; only three swords; only_three_words"),
    ]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, items, ITEM_SCHEMA)
    expected = reference_decontamination(rows, items)
    assert (20, 26, list(range(7, 19)), ["10", "9"]) in expected
    assert (
        sort_rows(
            find_benchmark_overlap(documents_df, benchmark_df, block_bytes=block_bytes)
        )
        == expected
    )
    clean_df = drop_contaminated(documents_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == documents_df.columns
    assert sort_rows(clean_df.select("doc_id")) == sort_rows(
        row[:1] for row in expected if not row[2]
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    documents_df = (
        make_documents_df(spark, [(1, "one two"), (2, "three")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        drop_contaminated(
            documents_df, make_documents_df(spark, [(1, "two three")], ITEM_SCHEMA)
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "rows, items",
    [(EDGE_CASE_ROWS, []), ([], [(1, "a b")])],
    ids=["no items", "no documents"],
)
def test_handles_empty_inputs(spark, rows, items):
    result_df = find_benchmark_overlap(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert sort_rows(result_df) == reference_decontamination(rows, items)


def test_benchmark_overlap_query_on_sample_data(spark, sample_dir, sample_rows):
    assert sort_rows(benchmark_overlap(spark, sample_dir)) == sort_rows(
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in reference_decontamination(
            sample_rows, read_table(spark, sample_dir, "benchmark").collect()
        )
    )
