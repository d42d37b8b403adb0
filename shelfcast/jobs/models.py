"""Jobs for training models, and for saving and loading them by name.

``rows`` is the output of ``select_model_rows`` on the prepared panel. It is scanned several times, so it should
be materialized, as the result of ``read_model_rows`` is. A training job saves a new version of its models;
the previous version stays current until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from shelfcast import defaults, features, keys
from shelfcast.errors import ValidationError
from shelfcast.jobs.lookback import last_prepared_rows
from shelfcast.models import smoothing
from shelfcast.models.boosting import train_trees
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.inputs import (
    MODEL_COLUMNS,
    SCALED_INPUTS,
    Encoder,
    select_model_rows,
)
from shelfcast.models.network import Network, train_network
from shelfcast.models.perceptron import PerceptronSettings, train_perceptron
from shelfcast.models.pipelines import PipelineScorer, fit_input_stages
from shelfcast.models.predictor import LinearPredictor, train_predictors
from shelfcast.models.scorer import Scorer
from shelfcast.models.sequence_training import train_on_runs
from shelfcast.models.specs import (
    DEMAND_MODELS,
    SHARDWISE_MLP_CLASSIFIER,
    SHARDWISE_CLASSIFIER,
    ModelSpec,
)
from shelfcast.models.stages import (
    CategoryIndexer,
    NumericAssembler,
    OneHotAssembler,
    SeriesScalerModel,
)
from shelfcast.models.stopping import FitResult, target_means, union_train_validation
from shelfcast.models.training import train
from shelfcast.operators.sampling import assign_hash_split
from shelfcast.operators.series import get_latest_rows
from shelfcast.periods import Period
from shelfcast.session import limit_codegen_method_size, run_concurrently
from shelfcast.sources.buckets import estimate_bucket_count, materialize_by
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse

S = TypeVar("S", bound=Scorer)

_TRAINERS = {"trees": train_trees, "network": train_network}
_MODEL_CLASSES = {
    "linear": LinearPredictor,
    "trees": PipelineScorer,
    "perceptron": PipelineScorer,
    "network": Network,
}


@dataclass(frozen=True)
class SplitConfig:
    """The training and holdout periods, and the seed used to sample validation rows."""

    training: Period = defaults.TRAINING_PERIOD
    holdout: Period = defaults.HOLDOUT
    seed: int = defaults.SEED

    def span(self) -> Period:
        """Return the period from the start of training to the end of the holdout."""
        return Period(self.training.start, self.holdout.end)

    def training_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows in the training period."""
        return rows.filter(self.training.holds())

    def holdout_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows in the holdout period."""
        return rows.filter(self.holdout.holds())

    def validates(self) -> Column:
        """Return a predicate for the validation set: a deterministic sample of the holdout used for early stopping."""
        return self.holdout.holds() & (assign_hash_split(self.seed) == "validation")

    def validation_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the ``validates`` predicate."""
        return rows.filter(self.validates())


def stage_model_rows(
    prepared_df: DataFrame, period: Period, n_buckets: int | None = None
) -> DataFrame:
    """Materialize the period's model rows in a scratch table. ``prepared_df`` must include the days before the period.

    With ``n_buckets`` the table is bucketed by shop and product, so that fitting or applying a scaler needs no shuffle.
    """
    rows = select_model_rows(prepared_df).filter(period.holds())
    return (
        materialize_by(rows, "model-rows", keys.SHOP_PRODUCT_KEY, n_buckets)
        if n_buckets
        else materialize(rows, "model-rows")
    )


def read_model_rows(
    warehouse: Warehouse, period: Period, lookback_rows: int = 0
) -> DataFrame:
    """Stage the period's model rows from the stored prepared panel, plus up to ``lookback_rows`` prior rows per series."""
    rows = warehouse.prepared.read(period).select(*MODEL_COLUMNS)
    n_buckets = estimate_bucket_count(rows)
    bucket_by_series = partial(
        materialize_by, label="series", key=keys.SERIES_KEY, n_buckets=n_buckets
    )
    if not period.start:
        return stage_model_rows(bucket_by_series(rows), period, n_buckets)
    # Read one extra row, because each row takes its lagged promotion from the previous one.
    lookback_df = last_prepared_rows(warehouse, period.start, lookback_rows + 1)
    rows = select_model_rows(
        bucket_by_series(rows.unionByName(lookback_df, allowMissingColumns=True))
    )
    result_df = rows.filter(period.holds())
    if lookback_rows:
        result_df = result_df.union(
            get_latest_rows(rows.filter(~period.holds()), lookback_rows)
        )
    return materialize_by(result_df, "model-rows", keys.SHOP_PRODUCT_KEY, n_buckets)


def store_model(warehouse: Warehouse, model: S) -> S:
    """Save a model with its scaling ranges and encoders as the current version under its name, and return it."""
    with warehouse.models(model.spec.name).new() as model_dir:
        model.save(warehouse.spark, model_dir)
    return model


def load_model(warehouse: Warehouse, name: str, version: int | None = None) -> Scorer:
    """Load a saved model of any type, defaulting to its current version."""
    versions = warehouse.models(name)
    model_dir = (
        versions.require_current() if version is None else versions.folder(version)
    )
    return _MODEL_CLASSES[ModelSpec.load(warehouse.spark, model_dir).learner].load(
        warehouse.spark, model_dir
    )


def load_forecaster(
    warehouse: Warehouse, specs: Sequence[ModelSpec] = DEMAND_MODELS
) -> Forecaster:
    """Load a forecaster from the current versions of a sale classifier and a quantity regressor."""
    return Forecaster(
        *run_concurrently(
            warehouse.spark,
            (partial(load_model, warehouse, spec.name) for spec in specs),
        )
    )


def train_models(
    specs: Sequence[ModelSpec],
    training: DataFrame,
    validation: DataFrame,
    starts: Mapping[str, Network] | None = None,
) -> list[Scorer]:
    """Train linear models, trees and networks independently, sharing preprocessing that is fitted once.

    A network is warm-started from the entry with its name in ``starts``, if there is one.
    """
    spark, trainers = training.sparkSession, {
        spec.name: _TRAINERS.get(spec.learner) for spec in specs
    }
    trainers |= {
        name: partial(train_network, start=initial_model)
        for name, initial_model in (starts or {}).items()
    }
    linear_specs, nonlinear_specs = (
        [spec for spec in specs if (spec.learner == "linear") == is_linear]
        for is_linear in (True, False)
    )
    if unsupported := [
        spec.name for spec in nonlinear_specs if spec.learner not in _TRAINERS
    ]:
        raise ValidationError(
            f"model '{unsupported[0]}' learns only from the stored shards"
        )

    def train_nonlinear_models() -> list[Scorer]:
        input_stages = fit_input_stages(training)
        rows = union_train_validation(training, validation)
        tasks = (
            partial(trainers[spec.name], spec, input_stages, rows)
            for spec in nonlinear_specs
        )
        return [model for model, _ in run_concurrently(spark, tasks)]

    groups = (
        (linear_specs, partial(train_predictors, linear_specs, training, validation)),
        (nonlinear_specs, train_nonlinear_models),
    )
    trained_groups = run_concurrently(
        spark, (train_group for group_specs, train_group in groups if group_specs)
    )
    models_by_name = {
        model.spec.name: model for models in trained_groups for model in models
    }
    return [models_by_name[spec.name] for spec in specs]


def train_demand_models(
    warehouse: Warehouse,
    rows: DataFrame,
    split: SplitConfig = SplitConfig(),
    specs: Sequence[ModelSpec] = DEMAND_MODELS,
) -> Forecaster:
    """Train a sale classifier and a quantity regressor of any type with early stopping, and save each by name."""
    models = train_models(specs, split.training_rows(rows), split.validation_rows(rows))
    return Forecaster(
        *run_concurrently(
            warehouse.spark,
            (partial(store_model, warehouse, model) for model in models),
        )
    )


def train_single_model(
    warehouse: Warehouse,
    spec: ModelSpec,
    rows: DataFrame,
    split: SplitConfig = SplitConfig(),
) -> tuple[LinearPredictor, FitResult]:
    """Train one model with early stopping, save its best iteration, and return it with the training history.

    For sequence models a sample is assigned to its last day, so ``rows`` should include history from before
    the training period.
    """
    encoder = Encoder.fit(split.training_rows(rows))
    encoded_df = encoder.transform(rows)
    if spec.sequence_length > 1:
        with limit_codegen_method_size(warehouse.spark):
            fit_result = train_on_runs(
                spec, encoded_df, split.training.holds(), split.validates()
            )
    else:
        fit_result = train(
            spec, split.training_rows(encoded_df), split.validation_rows(encoded_df)
        )
    return (
        store_model(warehouse, LinearPredictor(encoder.finished(), fit_result.model)),
        fit_result,
    )


def _load_shards(warehouse: Warehouse, spec: ModelSpec) -> dict[int, DataFrame]:
    shards_df = warehouse.shards.read()
    shard_ids = shards_df.filter(spec.applies()).agg(collect_set("shard")).first()[0]
    if not shard_ids:
        raise ValidationError(f"no shard holds a row for model '{spec.name}'")
    return {
        shard_id: shards_df.filter(col("shard") == shard_id)
        for shard_id in sorted(shard_ids)
    }


def train_on_shards(
    warehouse: Warehouse,
    spec: ModelSpec = SHARDWISE_CLASSIFIER,
    split: SplitConfig = SplitConfig(),
) -> tuple[LinearPredictor, dict[int, FitResult]]:
    """Train one model shard by shard, warm-starting from the best model so far, and save the final model.

    Uses the normalized inputs and targets, excluding ``action_type``, which would leak the label. Shards
    with no rows matching the model's filter are skipped.
    """
    encoder = Encoder.fit(
        warehouse.shards.read(), normalized_by=warehouse.ranges.read()
    )
    validation = split.validation_rows(warehouse.normalized.read(split.holdout)).filter(
        spec.applies()
    )
    validation = materialize(encoder.transform_normalized(validation), "validation")
    model, fit_results = None, {}
    for shard_id, rows in _load_shards(warehouse, spec).items():
        fit_results[shard_id] = train(
            spec,
            encoder.transform_normalized(rows),
            validation,
            start=model,
            first_round=0,
        )
        model = fit_results[shard_id].model
    return (
        store_model(warehouse, LinearPredictor(encoder.finished(), model)),
        fit_results,
    )


def train_perceptron_on_shards(
    warehouse: Warehouse,
    spec: ModelSpec = SHARDWISE_MLP_CLASSIFIER,
    split: SplitConfig = SplitConfig(),
    settings: PerceptronSettings = PerceptronSettings(),
) -> tuple[PipelineScorer, dict[int, FitResult]]:
    """Like ``train_on_shards``, but for an MLP sale classifier with one-hot encoded categories.

    The saved pipeline starts with a scaler that uses the same ranges as the shards, so it scores unscaled rows.
    """
    categorical_cols = features.STOCK_CATEGORIES
    shards = _load_shards(warehouse, spec)
    stages = [
        NumericAssembler(features.NUMERIC_INPUTS),
        CategoryIndexer(categorical_cols),
        OneHotAssembler(categorical_cols),
    ]
    preprocessor = Pipeline(stages=stages).fit(warehouse.shards.read())
    validation = split.validation_rows(warehouse.normalized.read(split.holdout))
    model, fit_results = None, {}
    for shard_id, rows in shards.items():
        examples_df = preprocessor.transform(
            union_train_validation(rows.drop("shard"), validation).filter(
                spec.applies()
            )
        )
        examples_df = materialize(
            examples_df.select("features", "validates", *spec.targets), "examples"
        )
        fit_results[shard_id] = train_perceptron(spec, examples_df, model, settings)
        model = fit_results[shard_id].model
    scaler = SeriesScalerModel(SCALED_INPUTS, warehouse.ranges.read())
    pipeline = PipelineModel([scaler, *preprocessor.stages, *model])
    return (
        store_model(
            warehouse, PipelineScorer(spec, pipeline, target_means(spec, examples_df))
        ),
        fit_results,
    )


def fit_smoothing_models(
    tables: RawTables,
    warehouse: Warehouse,
    first_test_day: date,
    weights: Sequence[float] = smoothing.SMOOTHING_WEIGHTS,
) -> None:
    """Select a smoothing model for each stock series, and save it with its error metrics and next forecast."""
    warehouse.smoothing_models.save(
        smoothing.fit_smoothing(tables["leftovers"], first_test_day, weights)
    )
