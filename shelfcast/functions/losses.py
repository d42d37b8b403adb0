"""Per-row losses and scores. Averaging one over a dataset gives the corresponding evaluation metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Probabilities are clipped this far from 0 and 1, so that a confident wrong prediction has a finite loss.
PROBABILITY_FLOOR = 1e-7

# Decision threshold: a product is predicted to sell at or above this probability.
SELL_THRESHOLD = 0.5


def cross_entropy(label: str, probability: str) -> Column:
    """Return the log loss: the negative natural logarithm of the probability assigned to the true label."""
    clipped = f"least(greatest({probability}, {PROBABILITY_FLOOR}D), 1 - {PROBABILITY_FLOOR}D)"
    return expr(f"-ln(if({label} = 1, {clipped}, 1 - {clipped}))")


def accuracy(label: str, probability: str) -> Column:
    """Return 1 if the predicted class matches the label, else 0."""
    return expr(f"double(({probability} >= {SELL_THRESHOLD}D) = ({label} = 1))")


def squared_error(actual: str, predicted: str) -> Column:
    """Return the squared difference between the actual and predicted values."""
    return expr(f"pow({actual} - {predicted}, 2)")


def absolute_error(actual: str, predicted: str) -> Column:
    """Return the absolute difference between the actual and predicted values."""
    return expr(f"abs({actual} - {predicted})")
