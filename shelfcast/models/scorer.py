"""The common interface of trained models, which lets jobs save, load and apply any of them by name."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfcast import keys
from shelfcast.models.specs import ModelSpec
from shelfcast.periods import ALL_TIME, Period


class TrainingSummary(NamedTuple):
    """The row count and target means of a model's latest training set. The means serve as a constant baseline."""

    row_count: int
    target_means: Mapping[str, float]


class ScoringInputs(NamedTuple):
    """Rows that have been joined to all of a model's lookup tables.

    Attributes:
        columns: Maps each model input to the columns of ``rows`` that represent it.
        score: Adds predictions to a DataFrame that has all of these columns. Requires no joins.
    """

    rows: DataFrame
    columns: Mapping[str, Sequence[str]]
    score: Callable[[DataFrame], DataFrame]


class Scorer(ABC):
    """A trained model that can score the output of ``select_model_rows``. Its ``spec`` defines what it predicts."""

    spec: ModelSpec
    trained_on: TrainingSummary

    @property
    @abstractmethod
    def ranges(self) -> DataFrame:
        """The scaling ranges, with one row per known shop and product."""

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``<target>_predicted`` for each target, in original units, ignoring the model's condition."""

    @abstractmethod
    def receive(self, rows: DataFrame) -> ScoringInputs:
        """Run the lookup step of ``score``, so that the inputs can be modified before predicting."""

    @abstractmethod
    def narrowed_to(self, rows: DataFrame) -> Scorer:
        """Prune a loaded model to the products and values in a small DataFrame, reading only their buckets."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to an empty folder. The spec is written last and acts as the completion marker."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorer:
        """Load the model saved in ``folder``."""

    def predict(self, rows: DataFrame, period: Period = ALL_TIME) -> DataFrame:
        """Score the rows in ``period`` that match the model's condition."""
        return self.score(rows.filter(period.holds() & self.spec.applies()))

    def predict_by_target(
        self, rows: DataFrame, period: Period = ALL_TIME
    ) -> DataFrame:
        """Run ``predict`` and unpivot to one row per ``target``, with ``actual`` and ``predicted`` columns."""
        spec = self.spec
        stack_args = ", ".join(
            f"'{target}', double({target}), {target}_predicted"
            for target in spec.targets
        )
        return self.predict(rows, period).select(
            lit(spec.name).alias("model_name"),
            lit(spec.condition).alias("row_condition"),
            *keys.SERIES_DAY_KEY,
            expr(
                f"stack({len(spec.targets)}, {stack_args}) AS (target, actual, predicted)"
            ),
        )
