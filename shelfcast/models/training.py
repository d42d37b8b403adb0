"""Iterative training of linear models with early stopping.

Each round fits a weighted ridge regression to the model's residuals and adds the result to its weights:
Newton boosting with a linear learner (Friedman, Hastie and Tibshirani, 2000). One distributed pass over
the rows yields the normal equations for all targets and the previous round's losses, so a few passes
replace the hundreds that gradient descent needs. The penalty decays each round, moving from a strongly
regularized model to a close fit, and the validation loss selects the best round. Any model can be
warm-started, including on different data, and only fixed-size aggregates ever leave the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from itertools import islice
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from shelfcast.errors import ValidationError
from shelfcast.models.model import LinearModel, to_matrix
from shelfcast.models.specs import ModelSpec
from shelfcast.models.stopping import (
    FitResult,
    TrainingRound,
    run_with_early_stopping,
    union_train_validation,
)
from shelfcast.session import run_concurrently, wide_rows
from shelfcast.shipping import ship_package

log = logging.getLogger(__name__)

# Cap on a row's working residual (its target change in score) per round. It damps the early rounds
# without changing the solution that training converges to.
_MAX_STEP_SIZE = {"binomial": 4, "poisson": 2}
_PENALTY_DECAY = 1.5
_VALUES_PER_BLOCK = 1 << 22
_SUMS_PER_TASK = 16

# A row's role for a given model: unused, training or validation.
_UNUSED, _TRAINS, _VALIDATES = range(3)
_MATRIX_COLUMNS = ("inputs", "targets", "roles")


class _Block(NamedTuple):
    validates: bool
    inputs: np.ndarray
    targets: np.ndarray


def _pack_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition into compressed matrices.

    Column-major order compresses well, since most inputs have low cardinality or repeat within a series.
    """
    for batch in partition:
        matrices = [to_matrix(batch[name]) for name in _MATRIX_COLUMNS]
        for row_indices in np.array_split(
            np.arange(len(batch)), matrices[0].size // _VALUES_PER_BLOCK + 1
        ):
            compressed = pa.compress(
                np.hstack([matrix[row_indices] for matrix in matrices]).tobytes("F"),
                "zstd",
                asbytes=True,
            )
            widths = [matrix.shape[1] for matrix in matrices]
            yield pa.RecordBatch.from_pylist(
                [{"size": len(row_indices), "widths": widths, "cells": compressed}]
            )


def _unpack_blocks(
    specs: Sequence[ModelSpec], number: int, row: Row
) -> Iterator[_Block]:
    """Decompress a packed matrix and yield the training and validation blocks for ``specs[number]``."""
    buffer = pa.decompress(
        row.cells, row.size * sum(row.widths) * np.float32().itemsize, "zstd"
    )
    matrix = np.frombuffer(buffer, np.float32).reshape(row.size, -1, order="F")
    inputs, targets, roles = np.hsplit(matrix, np.cumsum(row.widths[:-1]))
    model_targets = np.hsplit(
        targets, np.cumsum([len(spec.targets) for spec in specs])
    )[number]
    for role in (_TRAINS, _VALIDATES):
        if (mask := roles[:, number] == role).any():
            yield _Block(
                role == _VALIDATES, inputs[mask], model_targets[mask].astype(float)
            )


def _blocks(
    specs: Sequence[ModelSpec], encoded: DataFrame, marks: Sequence[Column]
) -> RDD:
    """Pack the examples into an RDD of matrices, so rounds avoid per-row conversion and can use ``treeAggregate``."""
    roles = (
        when(is_validation, _VALIDATES).otherwise(_TRAINS) for is_validation in marks
    )
    roles = array(
        *(
            when(spec.applies(), role).otherwise(_UNUSED)
            for spec, role in zip(specs, roles)
        )
    )
    targets = array(
        *(
            when(spec.applies(), col(name)).otherwise(0)
            for spec in specs
            for name in spec.targets
        )
    )
    filtered_df = encoded.filter(reduce(or_, (spec.applies() for spec in specs)))
    examples_df = filtered_df.select("inputs", targets, roles).toDF(*_MATRIX_COLUMNS)
    return examples_df.mapInArrow(
        _pack_partition, "size long, widths array<long>, cells binary"
    ).rdd


def total(partial_sums: RDD, length: int) -> tuple:
    """Sum an RDD of ``length``-element tuples element-wise using ``treeAggregate``."""

    def add_tuples(left: tuple, right: tuple) -> tuple:
        return tuple(map(add, left, right))

    depth = math.ceil(math.log(max(partial_sums.getNumPartitions(), 2), _SUMS_PER_TASK))
    return partial_sums.treeAggregate((0,) * length, add_tuples, add_tuples, depth)


def build_baseline_model(spec: ModelSpec, n_inputs: int) -> LinearModel:
    """Build a model whose raw score is the spec's ``start_input``, or 0 if it has none."""
    weights = np.zeros((len(spec.targets), 1 + n_inputs))
    if spec.start_input is not None:
        weights[:, 1:][:, spec.start_input] = 1
    return LinearModel(spec, weights.tolist(), 0, [])


def _init_model(spec: ModelSpec, blocks: RDD) -> LinearModel:
    """Build the baseline model, with intercepts calibrated to approximately match each target's training mean."""

    def compute_block_sums(block: _Block) -> tuple:
        expected = build_baseline_model(spec, block.inputs.shape[1]).expected(
            block.inputs
        )
        return (
            len(block.inputs),
            block.inputs.size,
            block.targets.sum(axis=0),
            expected.sum(axis=0),
        )

    n_rows, n_values, actual_sums, expected_sums = total(
        blocks.filter(lambda block: not block.validates).map(compute_block_sums), 4
    )
    if not n_rows:
        raise ValidationError(f"model '{spec.name}' has no rows to learn from")
    weights = np.array(build_baseline_model(spec, n_values // n_rows).weights)
    weights[:, 0] = [
        spec.score_of(actual / n_rows) - spec.score_of(expected / n_rows)
        for actual, expected in zip(actual_sums, expected_sums)
    ]
    return LinearModel(spec, weights.tolist(), n_rows, (actual_sums / n_rows).tolist())


def compute_irls_weights(
    spec: ModelSpec, actual: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return each row's IRLS weight: its predicted variance, increased for large residuals to cap the step size."""
    variance = expected * (1 - expected) if spec.family == "binomial" else expected
    return np.maximum(variance, abs(actual - expected) / _MAX_STEP_SIZE[spec.family])


def get_round_penalty(spec: ModelSpec, completed_rounds: int) -> float:
    """Return the regularization strength for the next round."""
    return spec.penalty / _PENALTY_DECAY**completed_rounds


def get_penalty_factors(spec: ModelSpec, n_inputs: int) -> np.ndarray:
    """Return each input's penalty multiplier. In a sequence, older time steps are penalized more."""
    return np.repeat(
        np.arange(spec.sequence_length, 0, -1) ** 1.5, n_inputs // spec.sequence_length
    )


def _compute_block_stats(model: LinearModel, block: _Block) -> tuple:
    """Return a block's row count and loss as (training, validation) pairs, and its normal equation terms."""
    actual = block.targets
    expected = model.expected(block.inputs)
    split_mask = np.array([not block.validates, block.validates])
    row_counts = split_mask * len(actual)
    loss_sums = split_mask * model.spec.losses(actual, expected).mean(axis=1).sum()
    if block.validates:
        return row_counts, loss_sums, 0, 0
    design_matrix = np.insert(block.inputs, 0, 1, axis=1)
    weights = compute_irls_weights(model.spec, actual, expected)
    weighted_matrices = (
        design_matrix * sqrt_weights[:, None]
        for sqrt_weights in np.sqrt(weights.T, dtype=np.float32)
    )
    return (
        row_counts,
        loss_sums,
        np.stack([matrix.T @ matrix for matrix in weighted_matrices]),
        (actual - expected).T @ design_matrix,
    )


def _apply_ridge_step(
    model: LinearModel, hessians: np.ndarray, gradients: np.ndarray, penalty: float
) -> LinearModel:
    """Apply one ridge-regularized Newton step to each target's weights."""
    weights = np.array(model.weights)
    penalty_matrix = np.diag(
        np.append(0.0, get_penalty_factors(model.spec, weights.shape[1] - 1))
    )
    for target_weights, hessian, gradient in zip(weights, hessians, gradients):
        target_weights += np.linalg.solve(
            hessian + penalty * hessian[0, 0] * penalty_matrix, gradient
        )
    return replace(model, weights=weights.tolist())


def _iter_training_rounds(
    model: LinearModel, blocks: RDD
) -> Iterator[TrainingRound[LinearModel]]:
    for round_number in range(model.spec.max_rounds + 1):
        row_counts, loss_sums, hessians, gradients = total(
            blocks.map(partial(_compute_block_stats, model)), 4
        )
        yield TrainingRound(
            round_number,
            model,
            *(
                float(loss / count) if count else None
                for loss, count in zip(loss_sums, row_counts)
            ),
        )
        model = _apply_ridge_step(
            model, hessians, gradients, get_round_penalty(model.spec, round_number)
        )


@contextmanager
def _cached_blocks(
    specs: Sequence[ModelSpec], encoded: DataFrame, marks: Sequence[Column]
) -> Iterator[list[RDD]]:
    """Yield each model's blocks from one shared cache. Lineage is preserved, so lost partitions can be recomputed."""
    ship_package(encoded.sparkSession)
    with wide_rows(encoded.sparkSession):
        packed_rdd = _blocks(specs, encoded, marks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    try:
        if len(specs) > 1:
            # Materialize the cache first, or concurrent fits would each populate it on different executors.
            packed_rdd.count()
        yield [
            packed_rdd.flatMap(partial(_unpack_blocks, specs, spec_idx))
            for spec_idx in range(len(specs))
        ]
    finally:
        packed_rdd.unpersist()


def _fit(
    spec: ModelSpec,
    blocks: RDD,
    *,
    validated: bool,
    start: LinearModel | None = None,
    first_round: int = 1,
) -> FitResult:
    model = _init_model(spec, blocks)
    rounds = _iter_training_rounds(
        replace(model, weights=start.weights) if start else model, blocks
    )
    result = run_with_early_stopping(
        islice(rounds, first_round, None), model.training_rows
    )
    if validated and result.kept.validation_loss is None:
        log.warning(
            "no validation row meets the condition of model '%s', so all its rounds were run",
            spec.name,
        )
    return result


def train(
    spec: ModelSpec,
    training: DataFrame,
    validation: DataFrame | Column | None = None,
    *,
    start: LinearModel | None = None,
    first_round: int = 1,
) -> FitResult:
    """Train on the encoded rows that match the spec's condition.

    Args:
        validation: Encoded validation rows, or a boolean column that flags them in ``training``. Used only for
            early stopping and selecting the best round. If none match the condition, there is no validation
            loss and all rounds are run.
        start: A model to warm-start from.
        first_round: If 0, the initial model is also a candidate, and is returned if no round improves on it.
    """
    if isinstance(validation, DataFrame):
        splits = (
            df.filter(spec.applies()).select("inputs", *spec.targets)
            for df in (training, validation)
        )
        packing_spec = replace(spec, condition="")
        encoded = union_train_validation(*splits)
        is_validation = col("validates")
    else:
        packing_spec = spec
        encoded = training
        is_validation = lit(False) if validation is None else validation
    with _cached_blocks([packing_spec], encoded, [is_validation]) as (blocks,):
        return _fit(
            spec,
            blocks,
            validated=validation is not None,
            start=start,
            first_round=first_round,
        )


def train_models(
    specs: Sequence[ModelSpec],
    encoded: DataFrame,
    validates: Column | None,
    unencoded: DataFrame | None = None,
) -> list[FitResult]:
    """Train several models independently, reading and caching the encoded rows once for all of them.

    ``validates`` flags the validation rows. If it is None, each model is trained as in ``train_on_all_rows``.
    """
    dates_df = encoded if unencoded is None else unencoded
    validation_flags = [
        _is_validation_day(spec, dates_df) if validates is None else validates
        for spec in specs
    ]

    def fit_model(spec: ModelSpec, blocks: RDD) -> FitResult:
        holdout_result = _fit(spec, blocks, validated=True)
        if validates is not None:
            return holdout_result
        refit_spec = replace(spec, max_rounds=holdout_result.kept.number)
        return _fit(
            refit_spec,
            blocks.map(lambda block: block._replace(validates=False)),
            validated=False,
        )

    with _cached_blocks(specs, encoded, validation_flags) as blocks:
        return run_concurrently(
            encoded.sparkSession,
            (partial(fit_model, *args) for args in zip(specs, blocks)),
        )


def _is_validation_day(spec: ModelSpec, dates_df: DataFrame) -> Column:
    first_day, last_day = (
        dates_df.filter(spec.applies())
        .agg(F.min("oper_day"), F.max("oper_day"))
        .first()
    )
    if first_day is None:
        raise ValidationError(f"model '{spec.name}' has no rows to learn from")
    return col("oper_day") > last_day - (last_day - first_day) // 5


def train_on_all_rows(
    spec: ModelSpec, training: DataFrame, unencoded: DataFrame | None = None
) -> FitResult:
    """Train without a separate validation set: tune the round count on the last 20% of days, then refit on all days.

    Both fits share the same cached blocks. If ``unencoded`` provides the same rows before encoding, the date range
    is computed from it and ``training`` is scanned only once.
    """
    return train_models([spec], training, None, unencoded)[0]
