"""A linear model bundled with its encoder: the unit that scores prepared rows and is saved by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast import features
from shelfcast.errors import ValidationError
from shelfcast.models.embeddings import compute_weighted_embeddings
from shelfcast.models.inputs import (
    Encoder,
    with_scaled_features,
    extract_effect_weights,
    get_feature_columns,
    with_input_array,
)
from shelfcast.models.model import LinearModel
from shelfcast.models.scorer import ScoringInputs, Scorer, TrainingSummary
from shelfcast.models.sequences import score_sequences
from shelfcast.models.specs import ModelSpec
from shelfcast.models.stopping import union_train_validation
from shelfcast.models.training import train_models
from shelfcast.operators import scaling
from shelfcast.periods import ALL_TIME, Period


@dataclass(frozen=True)
class LinearPredictor(Scorer):
    """A trained linear model and the encoder that builds its inputs.

    A sequence model only scores rows that have enough preceding rows in the input. A model trained on scaled
    targets predicts null for products without scaling ranges.
    """

    encoder: Encoder
    model: LinearModel

    @property
    def spec(self) -> ModelSpec:
        return self.model.spec

    @property
    def trained_on(self) -> TrainingSummary:
        return TrainingSummary(
            self.model.training_rows,
            dict(zip(self.spec.targets, self.model.target_means)),
        )

    @property
    def ranges(self) -> DataFrame:
        return self.encoder.ranges

    def score(self, rows: DataFrame) -> DataFrame:
        return self._scored(rows, lit(True))

    def predict(self, rows: DataFrame, period: Period = ALL_TIME) -> DataFrame:
        return self._scored(rows, period.holds() & self.spec.applies())

    def _scored(self, rows: DataFrame, row_filter: Column) -> DataFrame:
        spec = self.spec
        encoded_df = self.encoder.transform(rows)
        if spec.sequence_length > 1:
            predictions_df = score_sequences(self.model, encoded_df).filter(row_filter)
        else:
            predictions_df = self.model.predict(encoded_df.filter(row_filter)).drop(
                "inputs"
            )
        scaled_columns = {
            f"{target}_predicted": target
            for target in spec.targets
            if target in features.SCALED_COLUMNS
        }
        if self.encoder.normalized and scaled_columns:
            return scaling.unscale(predictions_df, self.encoder.ranges, scaled_columns)
        return predictions_df

    def receive(self, rows: DataFrame) -> ScoringInputs:
        if self.spec.sequence_length > 1 or self.encoder.normalized:
            raise ValidationError(
                f"model '{self.spec.name}' needs more than a row's own inputs to predict in units"
            )
        return ScoringInputs(
            with_scaled_features(self.encoder.attach(rows)),
            {
                name: get_feature_columns(name)
                for name in (*features.CATEGORICAL_INPUTS, *features.NUMERIC_INPUTS)
            },
            lambda features_df: self.model.predict(with_input_array(features_df)),
        )

    def narrowed_to(self, rows: DataFrame) -> LinearPredictor:
        return replace(self, encoder=self.encoder.narrowed_to(rows))

    def responses(self) -> DataFrame:
        """Return each category value's contribution to the score, per ``target``.

        The contribution is the value's ``bias`` plus the dot product of its ``embedding`` with the row's
        ``CONTEXT_FEATURES``.
        """
        target_dfs = []
        for target, weights in zip(self.spec.targets, self.model.weights):
            embeddings_df = compute_weighted_embeddings(
                self.encoder.vectors, extract_effect_weights(weights)
            )
            target_dfs.append(embeddings_df.select(lit(target).alias("target"), "*"))
        return reduce(DataFrame.union, target_dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoder and the model to an empty folder."""
        self.encoder.save(folder)
        self.model.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearPredictor:
        """Load the predictor saved in ``folder``."""
        return cls(
            model=LinearModel.load(spark, folder), encoder=Encoder.load(spark, folder)
        )


def train_predictors(
    specs: Sequence[ModelSpec], training: DataFrame, validation: DataFrame | None = None
) -> list[LinearPredictor]:
    """Fit an encoder on the output of ``select_model_rows``, encode it once, and train each model independently.

    Without ``validation``, the number of rounds is tuned on a holdout from the training days.
    """
    encoder = Encoder.fit(training)
    combined_df = union_train_validation(training, validation)
    # Keep only the inputs, the date, the validation flag and columns that a spec's targets or condition may reference.
    spec_columns = [
        name
        for name in combined_df.columns
        if any(name in spec.targets or name in spec.condition for spec in specs)
    ]
    encoded_df = encoder.transform(combined_df).select(
        *{"oper_day", "validates", "inputs", *spec_columns}
    )
    fit_results = train_models(
        specs, encoded_df, None if validation is None else col("validates"), training
    )
    return [LinearPredictor(encoder.finished(), result.model) for result in fit_results]
