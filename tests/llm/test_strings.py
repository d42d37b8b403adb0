"""Tests for the flat string buffer and winnowing against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.strings import StringBuffer, build_alphabet, ranges
from shelfcast.llm.winnowing import winnow
from tests.llm.corpus import generate_text

TEXT_LIST_STRATEGY = st.lists(
    st.text("aB é\n", max_size=12).map(str.encode), max_size=6
)


def test_treats_nulls_as_empty_and_respects_array_slices():
    assert list(StringBuffer.of(pa.array(["skipped", None, "é", ""]).slice(1))) == [
        b"",
        "é".encode(),
        b"",
    ]


@given(TEXT_LIST_STRATEGY, st.integers(1, 20))
def test_chunking_does_not_split_strings(texts, chunk_size):
    chunks = list(StringBuffer.of(texts).chunks(chunk_size))
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len(chunk) == 1 or len(chunk.data) <= chunk_size for chunk in chunks)


@given(TEXT_LIST_STRATEGY)
def test_words_do_not_span_text_boundaries(texts):
    words = StringBuffer.of(texts).words(build_alphabet(rb"\S"))
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in text.lower().split()
    ]
    assert list(zip(words.owners, words.spellings)) == expected


def test_winnowing_selects_one_consistent_fingerprint_per_window():
    passage = generate_text("passage", 9000).encode()
    texts = StringBuffer.of(
        [b"short", passage, b"", b"ab" * 200 + passage[1234:] + b"a" * 90]
    )
    fingerprints = winnow(texts, 7, 30)
    data = texts.data.tobytes()
    windows = ranges(fingerprints.first_window, fingerprints.n_windows)
    assert (
        windows.tolist()
        == ranges(texts.offsets[:-1], np.maximum(texts.lengths - 29, 0)).tolist()
    )
    fingerprint_by_window = {}
    for start, position, hash_value in zip(
        windows,
        *np.repeat(
            [fingerprints.position, fingerprints.hash], fingerprints.n_windows, axis=1
        )
    ):
        assert 0 <= position - start <= 23
        assert fingerprint_by_window.setdefault(
            data[start : start + 30], (position - start, hash_value)
        ) == (position - start, hash_value)
    assert len(fingerprints.hash) < len(windows) / 10
