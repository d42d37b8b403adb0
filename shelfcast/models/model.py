"""The trained linear model: its weights, scoring, and persistence as two JSON files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from shelfcast.functions.vectors import with_matrix_product
from shelfcast.models.specs import ModelSpec, read_model_part
from shelfcast.sources import files


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length, possibly nested, numeric lists to a matrix with one row per list."""
    values = list_array
    while pa.types.is_list(values.type):
        values = values.flatten()
    return values.to_numpy().astype(np.float32, copy=False).reshape(len(list_array), -1)


@dataclass(frozen=True)
class LinearModel:
    """Linear output layer. Each target's score is the log-odds of a sale or the log of the units sold.

    Attributes:
        weights: Per target, the intercept followed by a coefficient for each input.
        training_rows: Number of rows in the most recent training run.
        target_means: Mean of each target over those rows, used as the constant baseline.
    """

    spec: ModelSpec
    weights: list[list[float]]
    training_rows: int
    target_means: list[float]

    def expected(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted probability or units for each row of ``inputs`` and each target."""
        weights = np.array(self.weights).T
        return self.spec.expected(weights[0] + inputs @ weights[1:])

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``<target>_predicted`` for each target to rows that have ``inputs``. Supports streaming DataFrames."""
        return with_predictions(encoded_df, [self])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. The metadata is written last and marks the save as complete."""
        fitted_params = {
            name: value for name, value in vars(self).items() if name != "spec"
        }
        files.write_json(spark, f"{folder}/weights.json", fitted_params)
        self.spec.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load the model from ``folder``."""
        return cls(
            ModelSpec.load(spark, folder), **read_model_part(spark, folder, "weights")
        )


def with_predictions(
    encoded_df: DataFrame, models: Sequence[LinearModel], *, numbered: bool = False
) -> DataFrame:
    """Add predictions for models that share the same ``inputs``, using one matrix multiplication in the JVM.

    If ``numbered`` is true, the columns of model ``n`` are named ``<target>_predicted_<n>``.
    """
    has_time_steps = isinstance(
        encoded_df.schema["inputs"].dataType.elementType, ArrayType
    )
    inputs_sql = (
        f"concat(array(1F), {'flatten(inputs)' if has_time_steps else 'inputs'})"
    )
    scored_df = with_matrix_product(
        encoded_df,
        "_scores",
        inputs_sql,
        np.vstack([model.weights for model in models]).T,
    )
    predictions = {}
    for model_idx, model in enumerate(models):
        for name in model.spec.predicted:
            prediction_sql = model.spec.expected_sql(f"_scores[{len(predictions)}]")
            predictions[f"{name}_{model_idx}" if numbered else name] = expr(
                prediction_sql
            )
    return scored_df.withColumns(predictions).drop("_scores")
