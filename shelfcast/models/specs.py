"""Model specifications: the targets, row filter and hyperparameters of each model."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from typing import Literal

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from shelfcast import features
from shelfcast.errors import NotStoredError
from shelfcast.functions import losses
from shelfcast.functions.losses import PROBABILITY_FLOOR
from shelfcast.sources import files

# Raw scores are clipped to this magnitude, which keeps every prediction finite and positive.
SCORE_LIMIT = 25.0


@dataclass(frozen=True)
class ModelSpec:
    """A model's task and training settings.

    Attributes:
        name: The name under which the model is saved.
        targets: The columns to predict.
        condition: A SQL predicate that selects the training rows. Empty means all rows.
        family: ``binomial`` predicts a probability, and ``poisson`` a number of units.
        max_rounds: The maximum number of training rounds.
        penalty: The regularization strength of the first round. A larger value learns more slowly and smoothly.
        start_input: The index of an input that serves as the initial raw score. If None, training starts
            from a constant.
        sequence_length: The number of consecutive rows of a series in one sample.
        promotions: Which ``action_type`` a row uses: the ``previous`` row's, or the one ``planned`` for its day.
        learner: The model type. ``penalty``, ``start_input`` and ``sequence_length`` apply to ``linear`` models.
    """

    name: str
    targets: tuple[str, ...]
    condition: str
    family: Literal["binomial", "poisson"]
    max_rounds: int
    penalty: float = 0.5
    start_input: int | None = None
    sequence_length: int = 1
    promotions: Literal["previous", "planned"] = "previous"
    learner: Literal["linear", "trees", "network", "perceptron"] = "linear"

    @property
    def predicted(self) -> list[str]:
        """The prediction column name for each target."""
        return [f"{target}_predicted" for target in self.targets]

    def for_planning(self) -> ModelSpec:
        """Return a renamed copy of the spec that trains on planned promotions."""
        return replace(self, name=f"planned_{self.name}", promotions="planned")

    def applies(self) -> Column:
        """Return the condition as a boolean column."""
        return expr(self.condition.strip() or "true")

    def loss(self, target: str, predicted: str) -> Column:
        """Return the per-row cross-entropy or squared error used to evaluate the model."""
        return (
            losses.cross_entropy if self.family == "binomial" else losses.squared_error
        )(target, predicted)

    def metric(self, target: str, predicted: str) -> Column:
        """Return the per-row accuracy or absolute error, which is easier to interpret than the loss."""
        return (
            losses.accuracy if self.family == "binomial" else losses.absolute_error
        )(target, predicted)

    def losses(self, actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Compute ``loss`` on NumPy arrays, for use inside a task."""
        if self.family == "poisson":
            return (actual - expected) ** 2
        return -np.log(
            np.where(actual == 1, expected, 1 - expected).clip(
                PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR
            )
        )

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Apply the inverse link function, converting log odds to probabilities or log units to units."""
        scores = scores.clip(-SCORE_LIMIT, SCORE_LIMIT)
        return (
            1 / (1 + np.exp(-scores)) if self.family == "binomial" else np.exp(scores)
        )

    def expected_sql(self, score: str) -> str:
        """Return the SQL equivalent of ``expected``."""
        clipped = f"least(greatest({score}, -{SCORE_LIMIT}D), {SCORE_LIMIT}D)"
        return (
            f"1 / (1 + exp(-{clipped}))"
            if self.family == "binomial"
            else f"exp({clipped})"
        )

    def score_of(self, mean: float) -> float:
        """Apply the link function (the inverse of ``expected``), clipping to keep the result finite."""
        denominator = 1 - mean if self.family == "binomial" else 1
        return math.log(
            max(mean, PROBABILITY_FLOOR) / max(denominator, PROBABILITY_FLOOR)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the spec as the metadata of the model in ``folder``."""
        files.write_json(spark, f"{folder}/metadata.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelSpec:
        """Load the spec of the model in ``folder``."""
        metadata = read_model_part(spark, folder, "metadata")
        return cls(**metadata | {"targets": tuple(metadata["targets"])})


def read_model_part(spark: SparkSession, folder: str, part: str) -> dict:
    """Read a saved model's ``<part>.json``."""
    path = f"{folder}/{part}.json"
    if not files.exists(spark, path):
        raise NotStoredError(f"the model's {part} is missing: there is no {path}")
    return files.read_json(spark, path)


# The encoder's last two inputs are baseline scores derived from a series' recent averages.
SELL_CLASSIFIER = ModelSpec(
    "is_sell", ("is_sell",), "", "binomial", max_rounds=5, start_input=-2
)
COUNT_REGRESSOR = ModelSpec(
    "count",
    features.COUNT_TARGETS,
    "is_sell == 1",
    "poisson",
    max_rounds=10,
    start_input=-1,
)
DEMAND_MODELS = (SELL_CLASSIFIER, COUNT_REGRESSOR)

PLANNING_MODELS = tuple(spec.for_planning() for spec in DEMAND_MODELS)
SEQUENCE_MODEL = replace(
    SELL_CLASSIFIER, name="sequence", sequence_length=features.HISTORY_ROWS
)

# Shards contain scaled sales, whose averages cannot serve as a baseline score.
SHARDWISE_CLASSIFIER = replace(
    SELL_CLASSIFIER, name="shardwise", penalty=0.02, start_input=None
)
SHARDWISE_REGRESSOR = replace(
    COUNT_REGRESSOR, name="shardwise_count", penalty=0.02, start_input=None
)

# These nonlinear models learn thresholds and feature interactions, and are initialized from a constant.
BOOSTED_MODELS = tuple(
    replace(
        spec,
        name=f"boosted_{spec.name}",
        learner="trees",
        max_rounds=10,
        start_input=None,
    )
    for spec in DEMAND_MODELS
)
NETWORK_MODELS = tuple(
    replace(
        spec,
        name=f"network_{spec.name}",
        learner="network",
        max_rounds=10,
        start_input=None,
    )
    for spec in DEMAND_MODELS
)
SHARDWISE_MLP_CLASSIFIER = replace(
    SHARDWISE_CLASSIFIER, name="hidden_layer_shardwise", learner="perceptron"
)
