"""Document quality scoring with weak supervision (Ratner et al., 2016), requiring no manual labels.

Heuristic labeling functions vote on every document, and a label model estimates their accuracies from their
agreement across the corpus. Its posteriors serve as soft labels for a logistic regression on hashed features,
which then scores every document, including those on which all labeling functions abstain.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfcast.functions.vectors import sparse_vector
from shelfcast.llm.label_model import LabelModel, fit_label_model, logistic
from shelfcast.llm.strings import StringBuffer, group_into_lists
from shelfcast.llm.text_signals import LABELING_FUNCTIONS, TextSignals
from shelfcast.llm.workers import map_texts, struct_array
from shelfcast.sources.scratch import materialize

_EXAMPLES_PER_TASK = 4000


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear classifier over hashed features, with the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def predict(self, texts: StringBuffer) -> pa.Array:
        """Return the probability that each text is high quality, or 0 for a text with no words."""
        signals = TextSignals(texts)
        row_indices, features, values = signals.features(len(self.weights))
        log_odds = (
            np.bincount(row_indices, self.weights[features] * values, len(texts))
            + self.intercept
        )
        return pa.array(logistic(log_odds) * (signals.words.counts > 0))


def _vote_patterns(texts: StringBuffer) -> pa.Array:
    return pa.array([row.tobytes() for row in TextSignals(texts).votes()], pa.binary())


def _build_training_examples(
    label_model: LabelModel, n_features: int, texts: StringBuffer
) -> pa.Array:
    signals = TextSignals(texts)
    row_indices, features, values = signals.features(n_features)
    flat_indices, inverse = np.unique(
        row_indices * n_features + features, return_inverse=True
    )
    row_indices, features = np.divmod(flat_indices, n_features)
    return struct_array(
        good=label_model.posterior(signals.votes()),
        features=group_into_lists(
            pa.array(features, pa.int32()), row_indices, len(texts)
        ),
        values=group_into_lists(
            pa.array(np.bincount(inverse, values).astype(np.float32)),
            row_indices,
            len(texts),
        ),
    )


def fit_quality_model(
    documents: DataFrame,
    *,
    training_rows: int = 20_000,
    n_features: int = 1 << 16,
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on its posteriors.

    Args:
        training_rows: Approximate maximum number of distinct texts to train the classifier on, sampled by hash.
        penalty: L2 regularization strength of the classifier.
    """
    spark = documents.sparkSession
    texts = documents.select(col("text").cast("string")).filter(
        col("text").rlike(r"\S")
    )
    # Safe to collect: there are at most 3 ** len(LABELING_FUNCTIONS) patterns, regardless of corpus size.
    patterns = (
        texts.groupBy(map_texts(spark, _vote_patterns, "binary").alias("votes"))
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by("votes")
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        StringBuffer.of(patterns["votes"])
        .data.view(np.int8)
        .reshape(-1, len(LABELING_FUNCTIONS)),
        counts,
    )

    sample = texts.filter(
        pmod(xxhash64("text"), lit(max(int(counts.sum()), 1))) < training_rows
    ).distinct()
    example_col = map_texts(
        spark,
        partial(_build_training_examples, label_model, n_features),
        "good double, features array<int>, values array<float>",
    )
    examples = materialize(
        sample.select(example_col.alias("example")).select("example.*"), "examples"
    )
    n_examples = examples.count()
    if n_examples == 0:
        return QualityModel(label_model, np.zeros(n_features), 0.0)
    feature_vector = sparse_vector(str(n_features), "features", "values")
    # Encode each soft label as one positive and one negative example, weighted by the posterior.
    train_df = examples.repartition(n_examples // _EXAMPLES_PER_TASK + 1).withColumn(
        "x", feature_vector
    )
    train_df = train_df.selectExpr(
        "x", "stack(2, 1d, good, 0d, 1 - good) AS (label, weight)"
    )
    classifier = LogisticRegression(
        featuresCol="x",
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=60,
    ).fit(train_df)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` (0 to 1) and ``keep`` for every input row, regardless of its id.

    ``min_score`` is inclusive. Null or blank texts score 0. Duplicate rows get the same result, and long texts
    are not truncated. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        documents.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "double",
    )
    scored = documents.select("doc_id", score.alias("quality_score"))
    return scored.withColumn("keep", col("quality_score") >= min_score)
