"""Sample construction and scoring for models that take a sliding window of a series instead of a single row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit

from shelfcast import features
from shelfcast.functions.vectors import with_matrix_product
from shelfcast.models.model import LinearModel
from shelfcast.operators.series import series_window, aggregate_full_windows


def build_sequence_samples(
    encoded_df: DataFrame, length: int = features.HISTORY_ROWS
) -> DataFrame:
    """Build one sample per sliding window of ``length`` encoded rows in a series.

    A sample is the window's last row plus the window's ``first_day``. Its ``inputs`` hold the inputs of every time
    step, oldest first, so a model has one weight per input and position.
    """
    windows_df = aggregate_full_windows(
        encoded_df, length, {"steps": collect_list("inputs")}
    )
    return windows_df.drop("inputs").withColumnRenamed("steps", "inputs")


def score_sequences(model: LinearModel, encoded_df: DataFrame) -> DataFrame:
    """Score the windows that ``build_sequence_samples`` would produce, replacing ``inputs`` with the predictions.

    The windows are never materialized. A score is a sum of one term per time step, so each row is multiplied once
    by the weights of all positions, and each window then sums the term matching each of its rows' positions.
    """
    spec = model.spec
    weights = np.array(model.weights)
    length = spec.sequence_length
    position_weights = weights[:, 1:].reshape(len(spec.targets) * length, -1).T
    terms_df = with_matrix_product(encoded_df, "inputs", "inputs", position_weights)
    scores = {}
    for target_idx, (name, (intercept, *_)) in enumerate(
        zip(spec.predicted, model.weights)
    ):
        lagged_terms = (
            F.lag(col("inputs")[(target_idx + 1) * length - 1 - lag], lag).over(
                series_window()
            )
            for lag in range(length)
        )
        scores[name] = sum(lagged_terms, lit(intercept))
    windows_df = aggregate_full_windows(terms_df.withColumns(scores), length, {})
    return windows_df.withColumns(
        {name: expr(spec.expected_sql(name)) for name in scores}
    ).drop("inputs")
