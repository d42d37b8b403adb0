"""Two-stage demand forecaster: a classifier for whether a product sells, then a regressor for units sold."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.errors import ValidationError
from shelfcast.functions.losses import SELL_THRESHOLD
from shelfcast.models.inputs import Encoder
from shelfcast.models.model import with_predictions
from shelfcast.models.predictor import LinearPredictor
from shelfcast.models.scorer import Scorer

Gate = Literal["predicted", "expected", "actual", "none"]

# SQL multiplier applied to the second stage's predicted units for each gating mode.
GATES = {
    "predicted": f"int(is_sell_predicted >= {SELL_THRESHOLD}D)",
    "expected": "is_sell_predicted",
    "actual": "is_sell",
    "none": "1",
}


@dataclass(frozen=True)
class Forecaster:
    """Combines the sale classifier and the quantity regressor. Each can be any ``Scorer``."""

    will_it_sell: Scorer
    how_many: Scorer

    @property
    def stages(self) -> tuple[Scorer, Scorer]:
        """The classifier and the regressor, in scoring order."""
        return self.will_it_sell, self.how_many

    @property
    def trained_together(self) -> bool:
        """Whether both models are linear and share an encoder. False once only one has been replaced."""
        are_linear = all(isinstance(stage, LinearPredictor) for stage in self.stages)
        return (
            are_linear
            and self.will_it_sell.encoder.fit_id == self.how_many.encoder.fit_id
        )

    @property
    def encoder(self) -> Encoder:
        """The shared encoder. Raises ``ValidationError`` if the models do not share one."""
        if not self.trained_together:
            raise ValidationError("this needs two models that were trained together")
        return self.will_it_sell.encoder

    def narrowed_to(self, rows: DataFrame) -> Forecaster:
        """Filter the loaded models' ranges, codes and vectors to those needed to score a small DataFrame."""
        if not self.trained_together:
            return Forecaster(*(stage.narrowed_to(rows) for stage in self.stages))
        shared_encoder = self.encoder.narrowed_to(rows)
        return Forecaster(
            *(replace(stage, encoder=shared_encoder) for stage in self.stages)
        )

    def predict(self, rows: DataFrame, gate: Gate = "predicted") -> DataFrame:
        """Add both stages' predictions to the output of ``select_model_rows``. Supports streaming DataFrames.

        Args:
            gate: How the first stage adjusts the predicted units. ``predicted`` zeroes them where the sale
                probability is below the threshold. ``expected`` multiplies them by that probability; use it
                when summing forecasts. ``actual`` zeroes them where the true label is 0, to evaluate the
                second stage in isolation. ``none`` leaves them as the expected units conditional on a sale.
        """
        if self.trained_together:
            return self.predict_encoded(self.encoder.transform(rows), gate)
        for stage in self.stages:
            rows = stage.score(rows)
        return self._gated(rows, gate)

    def predict_encoded(
        self, encoded_df: DataFrame, gate: Gate = "predicted"
    ) -> DataFrame:
        """Like ``predict``, for rows that already have the ``inputs`` column."""
        return self._gated(
            with_predictions(encoded_df, [stage.model for stage in self.stages]).drop(
                "inputs"
            ),
            gate,
        )

    def _gated(self, predictions_df: DataFrame, gate: Gate) -> DataFrame:
        prediction_cols = self.how_many.spec.predicted
        return predictions_df.withColumns(
            {name: expr(f"{name} * {GATES[gate]}") for name in prediction_cols}
        )
