"""Tests for the label model on votes of known accuracy, and for the quality scorer on held-out texts and labels."""

from dataclasses import replace
from math import prod

import numpy as np
import pytest

from shelfcast.llm.label_model import fit_label_model
from shelfcast.llm.quality import fit_quality_model, score_quality
from shelfcast.llm.queries import document_quality, read_table
from shelfcast.llm.strings import StringBuffer
from shelfcast.llm.text_signals import BAD, TextSignals
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text

# Synthetic corruptions that turn clean prose into low-quality test data.
CORRUPTIONS = (
    lambda words: " ".join(f"{word}~~^" for word in words),
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " ".join(
        f"{len(word) * 7919 + n};{n}=" for n, word in enumerate(words)
    ),
)


def make_mixed_quality_rows(ids):
    """Return (doc_id, text) rows, corrupting the text of every id divisible by five."""
    texts = {n: generate_text(n, 60 + n % 90) for n in ids}
    return [
        (n, text if n % 5 else CORRUPTIONS[n // 5 % 4](text.split()))
        for n, text in texts.items()
    ]


def test_expectation_maximization_recovers_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.8, 0.97])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.6, 0.3])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_computes_metrics_for_short_text():
    metrics = TextSignals(StringBuffer.of([b"x", b"x x AB! #12 word."])).measures()
    expected = {
        "echo_share": 1 / 5,
        "top_word_share": 2 / 5,
        "symbol_share": 1 / 13,
        "capital_share": 2 / 8,
    }
    assert {name: metrics[name][1] for name in expected} == pytest.approx(expected)


def test_multiple_labeling_functions_flag_each_corruption_and_none_flag_clean_text():
    rows = make_mixed_quality_rows(range(40))
    bad_vote_counts = (
        TextSignals(StringBuffer.of([text.encode() for _, text in rows])).votes() == BAD
    ).sum(axis=1)
    assert all(
        count == 0 if n % 5 else count >= 2 for n, count in enumerate(bad_vote_counts)
    )


def test_non_latin_prose_is_flagged_only_when_all_caps():
    # Fictional news text.
    russian = (
        "Городской совет во вторник утвердил новый план развития общественного транспорта. По словам представителя "
        "администрации, в ближайшие три года в городе появятся две трамвайные линии — «Северная» и «Речная». Жители "
        "смогут высказать свои предложения на открытых слушаниях, которые пройдут в конце месяца."
    )
    chinese = "市议会周二批准了新的公共交通计划。据政府代表介绍，未来三年将新建两条有轨电车线路！\n居民可以在月底提出建议。"
    japanese = "市議会は火曜日、新しいバスの計画を承認しました。"
    thai = "สภาเมืองอนุมัติแผนขนส่งใหม่ เมื่อวันอังคาร"
    texts = [russian, chinese, japanese, thai, russian.upper()]
    votes = TextSignals(StringBuffer.of([text.encode() for text in texts])).votes()
    assert (votes == BAD).any(axis=1).tolist() == [False, False, False, False, True]


def reference_posteriors(votes):
    """Return P(good) for each text by running expectation-maximization on unaggregated votes with the label model's priors."""
    posteriors = [float(BAD not in row) for row in votes]
    for _ in range(200):
        likelihoods = []
        for weights, label, prior in (
            (posteriors, 1, 0.95),
            ([1 - p for p in posteriors], -1, 0.4),
        ):
            weighted_votes = [
                [(weight, vote) for weight, vote in zip(weights, column) if vote]
                for column in zip(*votes)
            ]
            accuracies = [
                (sum(w for w, v in pairs if v == label) + 2 * prior)
                / (sum(w for w, _ in pairs) + 2)
                for pairs in weighted_votes
            ]
            likelihoods.append(
                [
                    prod(
                        p if v == label else 1 - p for p, v in zip(accuracies, row) if v
                    )
                    for row in votes
                ]
            )
        class_prior = (sum(posteriors) + 2 * 0.8) / (len(posteriors) + 2)
        posteriors = [
            class_prior * a / (class_prior * a + (1 - class_prior) * b)
            for a, b in zip(*likelihoods)
        ]
    return np.array(posteriors)


def test_scores_match_reference_logistic_regression_and_ties_are_kept(spark):
    rows = make_mixed_quality_rows(range(60))
    n_features = 32
    penalty = 0.01
    signals = TextSignals(StringBuffer.of([text.encode() for _, text in rows]))
    soft_labels, (row_indices, feature_indices, values) = reference_posteriors(
        signals.votes().tolist()
    ), signals.features(n_features)
    design_matrix = np.zeros((len(rows), n_features + 1))
    weights = np.zeros(n_features + 1)
    np.add.at(design_matrix, (row_indices, feature_indices), values)
    design_matrix[:, -1], ridge = 1, len(rows) * penalty * np.diag(
        [1] * n_features + [0]
    )
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * probs * (1 - probs) @ design_matrix + ridge
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (soft_labels - probs) - ridge @ weights
        )

    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, n_features=n_features, penalty=penalty)
    scored_rows = sorted(score_quality(docs_df, model).collect())
    assert [row.quality_score for row in scored_rows] == pytest.approx(probs, abs=1e-3)
    zero_weight_model = replace(model, weights=0 * model.weights, intercept=0.0)
    assert {row[1:] for row in score_quality(docs_df, zero_weight_model).collect()} == {
        (0.5, True)
    }


def test_model_fitted_on_sample_classifies_unseen_texts(spark):
    model = fit_quality_model(
        make_documents_df(spark, make_mixed_quality_rows(range(600))), training_rows=300
    )
    scored_df = score_quality(
        make_documents_df(spark, make_mixed_quality_rows(range(1000, 1100))), model
    )
    assert sort_rows(scored_df.select("doc_id", "keep")) == sort_rows(
        (n, n % 5 > 0) for n in range(1000, 1100)
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, [(1, generate_text(1, 50))], []],
    ids=["odd", "only prose", "empty"],
)
def test_scores_edge_case_inputs(spark, rows):
    docs_df = make_documents_df(spark, rows)
    scored_rows = score_quality(docs_df, fit_quality_model(docs_df)).collect()
    assert sort_rows(
        (row.doc_id, row.quality_score == 0) for row in scored_rows
    ) == sort_rows((doc_id, not (text or "").strip()) for doc_id, text in rows)
    assert all(0 <= row.quality_score <= 1 for row in scored_rows) and (
        len(rows) != 1 or scored_rows[0].keep
    )


def test_query_agrees_with_ground_truth_on_sample_data(spark, sample_dir):
    rows = (
        document_quality(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.keep == row.quality for row in rows]) >= 0.95
