"""Tests for the forward algorithm against exhaustive segmentation, and for language ID on held-out texts."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import piece_lattice
from shelfcast.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from shelfcast.llm.piece_lattice import PieceVocabulary
from shelfcast.llm.queries import document_languages, read_table
from shelfcast.llm.strings import StringBuffer
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = ("de", "en", "fr")


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def forward_backward(word, log_probs):
    """Return a word's log probability and expected piece counts, using an unvectorized forward-backward pass."""
    spans = (
        (start, end)
        for start in range(len(word))
        for end in range(start + 1, min(start + 50, len(word)) + 1)
    )
    arcs = [
        (start, end, word[start:end])
        for start, end in spans
        if word[start:end] in log_probs
    ]
    forward = [0] + [-np.inf] * len(word)
    backward = [-np.inf] * len(word) + [0]
    for start, end, piece in arcs:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece])
    counts = Counter()
    for start, end, piece in reversed(arcs):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + log_probs[piece]
        )
        counts[piece] += np.exp(
            forward[start] + log_probs[piece] + backward[end] - forward[-1]
        )
    return forward[-1], counts


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(30)
    ]
    rows += [
        (40, None, "xx"),
        (41, generate_text(0, 80, "ru"), None),
        (None, "123", "en"),
        rows[0],
    ]
    return fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = PieceVocabulary([b"ab", b"ba", b"aba", b"abab", b" a"])
    words = [b" ababab", b"x", b"baab"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    likelihoods = []
    counts = np.zeros(len(vocabulary.pieces))
    for frequency, word in enumerate(words, start=1):
        paths = list(enumerate_segmentations(word, vocabulary.pieces))
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                counts, path, frequency * probs[path, 0].prod() / likelihoods[-1][0]
            )
    assert vocabulary.log_likelihoods(
        StringBuffer.of(words), np.log(probs)
    ) == pytest.approx(np.log(likelihoods))
    assert vocabulary.expected_counts(
        StringBuffer.of(words), np.arange(1, 4), np.log(probs[:, 0])
    ) == pytest.approx(counts)


@pytest.mark.parametrize("part_bytes", [5, 7, 256])
def test_chunking_long_words_does_not_change_scores(monkeypatch, part_bytes):
    monkeypatch.setattr(piece_lattice, "_PART_BYTES", part_bytes)
    monkeypatch.setattr(piece_lattice, "_LATTICE_CELLS", 20_000)
    rng = np.random.default_rng(0)
    vocabulary = PieceVocabulary([b"ab", b"ba", b"aaa", b"ababa", "文".encode()])
    words = [
        "".join(rng.choice([*"aab文"], size)).encode()
        for size in (2000, 1, 5, 9, 12, 200)
    ] + [b"a" * 257]
    log_probs = np.log(rng.dirichlet(np.ones(len(vocabulary.pieces)))) / 4
    scores, counts = zip(
        *(
            forward_backward(word, dict(zip(vocabulary.pieces, log_probs)))
            for word in words
        )
    )
    assert vocabulary.log_likelihoods(
        StringBuffer.of(words), log_probs
    ) == pytest.approx(scores, rel=1e-12)
    actual_counts = vocabulary.expected_counts(
        StringBuffer.of(words), np.full(len(words), 2), log_probs
    )
    assert actual_counts == pytest.approx(
        [
            2 * sum(word_counts[piece] for word_counts in counts)
            for piece in vocabulary.pieces
        ]
    )


def test_training_and_scoring_match_reference_implementation(spark):
    def tokenize(text):
        return [
            f" {word}".encode()
            for word in re.findall("[A-Za-z\x80-\U0010ffff]+", text.lower())
        ]

    rows = [
        (n, generate_text(n, 25, lang), lang)
        for n, lang in enumerate(["de", "en", "en"])
    ]
    rows.append((3, re.sub("[ .]", "", generate_text(3, 90, "de")), "de"))
    fitted_model = fit_language_model(
        make_documents_df(spark, [*rows, rows[1]], LABELLED_SCHEMA)
    )
    reference_models = []
    pieces = fitted_model.vocabulary.pieces
    uniform_log_probs = dict.fromkeys(pieces, -np.log(len(pieces)))
    for lang_rows in ([rows[0], rows[3]], [rows[1], rows[1], rows[2]]):
        log_probs = uniform_log_probs
        for _ in range(3):
            counts = sum(
                (
                    forward_backward(word, log_probs)[1]
                    for row in lang_rows
                    for word in tokenize(row[1])
                ),
                Counter(),
            )
            probs = np.array([counts[piece] for piece in pieces]) / counts.total()
            log_probs = dict(zip(pieces, np.log(0.99 * probs + 0.01 / len(pieces))))
        reference_models.append((len(lang_rows) / 5, log_probs))

    texts = ["st", "Ge he, ver!", "x", "ein ing 12 Ä", "ç"]
    predictions = sorted(
        identify_languages(
            make_documents_df(spark, list(enumerate(texts))), fitted_model
        ).collect()
    )
    for text, row in zip(texts, predictions, strict=True):
        models = (*reference_models, (0.01, uniform_log_probs))
        joint_probs = [
            prior
            * np.exp(
                sum(
                    forward_backward(word, lang_log_probs)[0] for word in tokenize(text)
                )
            )
            for prior, lang_log_probs in models
        ]
        assert row[1:] == (
            ("de", "en")[np.argmax(joint_probs[:2])],
            pytest.approx(max(joint_probs[:2]) / sum(joint_probs)),
        )


def test_ties_are_broken_alphabetically(spark):
    same_text_df = make_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], LABELLED_SCHEMA
    )
    predictions = identify_languages(
        same_text_df, fit_language_model(same_text_df)
    ).collect()
    assert [row[1:] for row in predictions] == [("aa", pytest.approx(0.5))] * 2


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == list(LANGUAGES)
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1)


def test_classifies_unseen_documents_on_full_text_ignoring_case(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 6, LANGUAGES[n % 3]).upper()) for n in range(30)
    ]
    rows += [
        (32, generate_text(1, 3000, "en") + generate_text(2, 9000, "fr")),
        (33, generate_text(3, 400, "de").replace(" ", "")),
    ]
    for row in identify_languages(make_documents_df(spark, rows), model).collect():
        assert row.lang_pred == LANGUAGES[row.doc_id % 3] and 0.9 < row.score <= 1


def test_handles_edge_case_rows_and_unknown_language(spark, model):
    rows = [*EDGE_CASE_ROWS, (50, generate_text(0, 40, "ru")), (51, "— « » 🙂")]
    documents_df = make_documents_df(spark, rows)
    predictions = identify_languages(documents_df, model).collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        row.score < 0.01
        for row in predictions
        if row.lang_pred == "und" or row.doc_id == 50
    )
    filtered_df = filter_by_language_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        row[:1] for row in predictions if row.score >= 0.5
    )


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = make_documents_df(spark, [], LABELLED_SCHEMA)
    assert sort_rows(
        identify_languages(
            make_documents_df(spark, [(1, "text")]), fit_language_model(empty_df)
        )
    ) == [(1, "und", 0.0)]
    assert identify_languages(empty_df, model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_documents_df(
                spark, [(n, "a", str(n)) for n in range(3)], LABELLED_SCHEMA
            ),
            max_languages=2,
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
