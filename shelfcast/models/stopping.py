"""Iterative training and early stopping utilities shared by all model types."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from shelfcast.errors import ValidationError
from shelfcast.models.scorer import TrainingSummary
from shelfcast.models.specs import ModelSpec

M = TypeVar("M")

# Training stops after this many consecutive rounds without an improvement in validation loss.
PATIENCE = 2


@dataclass(frozen=True)
class TrainingRound(Generic[M]):
    """The model and its losses after a round. The validation loss is None if there were no validation rows."""

    number: int
    model: M
    training_loss: float
    validation_loss: float | None


@dataclass(frozen=True)
class FitResult(Generic[M]):
    """The history of one training run."""

    rounds: Sequence[TrainingRound[M]]
    training_rows: int

    @property
    def kept(self) -> TrainingRound[M]:
        """The best round: the earliest with the lowest validation loss, or the last if there was no validation."""
        if self.rounds[-1].validation_loss is None:
            return self.rounds[-1]
        return min(
            self.rounds, key=lambda training_round: training_round.validation_loss
        )

    @property
    def model(self) -> M:
        """The model from the best round."""
        return self.kept.model


def run_with_early_stopping(
    rounds: Iterable[TrainingRound[M]], training_rows: int
) -> FitResult[M]:
    """Consume ``rounds`` until exhausted, or until ``PATIENCE`` consecutive rounds fail to improve on the best."""
    history = []
    for current_round in rounds:
        history.append(current_round)
        if (
            current_round.number
            == FitResult(history, training_rows).kept.number + PATIENCE
        ):
            break
    return FitResult(history, training_rows)


def union_train_validation(
    training: DataFrame, validation: DataFrame | None
) -> DataFrame:
    """Union the training and validation sets, flagging validation rows in the ``validates`` column."""
    training_df = training.withColumn("validates", lit(False))
    return (
        training_df
        if validation is None
        else training_df.unionByName(validation.withColumn("validates", lit(True)))
    )


def target_means(spec: ModelSpec, examples_df: DataFrame) -> TrainingSummary:
    """Return the row count and target means of the training rows. Raise ``ValidationError`` if there are none."""
    row_count, *means = (
        examples_df.filter("NOT validates")
        .agg(count("*"), *map(avg, spec.targets))
        .first()
    )
    if not row_count:
        raise ValidationError(f"model '{spec.name}' has no rows to learn from")
    return TrainingSummary(row_count, dict(zip(spec.targets, means)))


def compute_train_validation_losses(
    spec: ModelSpec, scored_df: DataFrame
) -> tuple[float, float | None]:
    """Return the mean training loss and mean validation loss of scored rows, averaged over the targets."""
    loss = sum(map(spec.loss, spec.targets, spec.predicted)) / len(spec.targets)
    return tuple(
        scored_df.agg(
            *(
                avg(when(col("validates") == is_validation, loss))
                for is_validation in (False, True)
            )
        ).first()
    )
