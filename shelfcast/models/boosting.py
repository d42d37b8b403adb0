"""Gradient-boosted trees, which learn feature thresholds and interactions automatically.

A target's score is the log odds of a sale or the log of units sold. Each round fits a small MLlib random forest to the
Newton step of that score on all training rows, and adds it scaled by the learning rate (Friedman, Hastie and
Tibshirani, 2000). A forest's trees are trained in the same passes over the data, and their mean is stable enough for a
high learning rate, so ten rounds match many dozens of single trees. MLlib's built-in booster supports neither Poisson
loss nor early stopping with patience. Each target's retained trees are still packaged as an MLlib GBT model, so
scoring runs in the JVM.

Categorical features are passed as integer codes, and probability models also get their lifts. Unit count models do
not: their lifts are mostly redundant with the series' averages and increased the error on held-out months.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.defaults import SEED
from shelfcast.features import CATEGORICAL_INPUTS
from shelfcast.models.lifts import compute_daily_lifts, get_final_lifts, with_lifts
from shelfcast.models.pipelines import PipelineScorer
from shelfcast.models.specs import ModelSpec
from shelfcast.models.stages import CategoryLiftModel, DenseAssembler
from shelfcast.models.stopping import (
    FitResult,
    TrainingRound,
    compute_train_validation_losses,
    target_means,
    run_with_early_stopping,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the forest trained in each boosting round.

    Attributes:
        trees: Number of trees per round. Each split considers a random ``input_share`` fraction of the features.
        depth: Maximum tree depth, which also limits the number of features in an interaction.
        bins: Number of quantile bins used to find candidate split thresholds for a feature.
        leaf_rows: Minimum number of rows per leaf.
        step: Learning rate applied to each round's forest.
        prior_rows: Smoothing strength: the row count at which a category value's lift gets half weight.
    """

    trees: int = 4
    input_share: float = 0.5
    depth: int = 5
    bins: int = 128
    leaf_rows: int = 40
    step: float = 0.5
    prior_rows: int = 20
    seed: int = SEED


def _hessian_sql(spec: ModelSpec, actual: str, predicted: str) -> str:
    """Return SQL for a row's Newton step weight, inflated for large residuals to bound the step size."""
    if spec.family == "binomial":
        return f"greatest({predicted} * (1 - {predicted}), abs({actual} - {predicted}) / 4)"
    return f"(greatest({actual}, 0) + {predicted}) / 2"


def _build_ensemble(
    spark: SparkSession,
    forests: Sequence[RandomForestRegressionModel],
    learning_rate: float,
) -> GBTRegressionModel:
    """Combine the trees of all rounds into one model. Only MLlib's Java API exposes the required constructor."""
    regression = spark._jvm.org.apache.spark.ml.regression
    gateway = spark.sparkContext._gateway
    weighted_trees = [
        (tree, learning_rate / forest.getNumTrees)
        for forest in forests
        for tree in forest._java_obj.trees()
    ]
    trees = gateway.new_array(
        regression.DecisionTreeRegressionModel, len(weighted_trees)
    )
    weights = gateway.new_array(spark._jvm.double, len(weighted_trees))
    for i, (tree, weight) in enumerate(weighted_trees):
        trees[i], weights[i] = tree, weight
    return GBTRegressionModel(
        regression.GBTRegressionModel(f"boosted_{forests[-1].uid}", trees, weights)
    )


def _iter_boosting_rounds(
    spec: ModelSpec,
    examples_df: DataFrame,
    means: dict[str, float],
    settings: TreeSettings,
) -> Iterator[TrainingRound]:
    """Yield each boosting round's losses and the pipeline stages that compute predictions from ``features``."""
    spark = examples_df.sparkSession
    forests = {target: [] for target in spec.targets}
    score_exprs = {
        target: f"{spec.score_of(mean)!r}D + {target}_score"
        for target, mean in means.items()
    }
    prediction_exprs = (
        f"{spec.expected_sql(score)} AS {target}_predicted"
        for target, score in score_exprs.items()
    )
    inverse_link = SQLTransformer(
        statement=f"SELECT *, {', '.join(prediction_exprs)} FROM __THIS__"
    )
    scored_df = inverse_link.transform(
        examples_df.withColumns(
            {f"{target}_score": lit(0.0) for target in spec.targets}
        )
    )

    def fit_round(target: str, round_number: int) -> GBTRegressionModel:
        weight = _hessian_sql(spec, target, f"{target}_predicted")
        residuals_df = scored_df.filter("NOT validates").selectExpr(
            "features",
            f"({target} - {target}_predicted) / ({weight}) AS label",
            f"{weight} AS weight",
        )
        estimator = RandomForestRegressor(
            weightCol="weight",
            numTrees=settings.trees,
            featureSubsetStrategy=str(float(settings.input_share)),
            bootstrap=False,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            minInstancesPerNode=settings.leaf_rows,
            seed=settings.seed + round_number,
        )
        forests[target].append(estimator.fit(residuals_df))
        return _build_ensemble(spark, forests[target], settings.step).setPredictionCol(
            f"{target}_score"
        )

    for round_number in range(1, spec.max_rounds + 1):
        stages = [
            *run_concurrently(
                spark,
                (partial(fit_round, target, round_number) for target in spec.targets),
            ),
            inverse_link,
        ]
        scored_df = PipelineModel(stages).transform(examples_df)
        yield TrainingRound(
            round_number, stages, *compute_train_validation_losses(spec, scored_df)
        )


def _fit_lift_encoding(
    inputs: PipelineModel, rows: DataFrame, label: str, prior_rows: int
) -> tuple[PipelineModel, DataFrame]:
    """Return the input pipeline with a final lift stage appended, and the transformed rows.

    Training rows get lifts computed from earlier days only.
    """
    training_df = rows.filter("NOT validates")
    validation_df = rows.filter("validates")
    daily_lifts_df = materialize(
        compute_daily_lifts(training_df, CATEGORICAL_INPUTS, label, prior_rows),
        "daily-lifts",
    )
    lift_model = CategoryLiftModel(
        CATEGORICAL_INPUTS, materialize(get_final_lifts(daily_lifts_df), "lifts")
    )
    pipeline = PipelineModel([*inputs.stages, lift_model])
    training_df = with_lifts(
        inputs.transform(training_df), daily_lifts_df, CATEGORICAL_INPUTS, "oper_day"
    )
    return pipeline, training_df.unionByName(pipeline.transform(validation_df))


def train_trees(
    spec: ModelSpec,
    inputs: PipelineModel,
    rows: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> tuple[PipelineScorer, FitResult]:
    """Train boosted trees for each target on the rows matching the spec's condition, and keep the best round.

    Args:
        inputs: Fitted pipeline from ``fit_input_stages``.
        rows: Output of ``select_model_rows``. Rows flagged by ``validates`` are used only for early stopping.
    """
    rows = rows.filter(spec.applies())
    assembler = DenseAssembler(CATEGORICAL_INPUTS)
    if spec.family == "binomial":
        inputs, rows = _fit_lift_encoding(
            inputs, rows, spec.targets[0], settings.prior_rows
        )
    else:
        rows = inputs.transform(rows)
    examples_df = materialize(
        assembler.transform(rows).select("features", "validates", *spec.targets),
        "examples",
    )
    training_stats = target_means(spec, examples_df)
    fit_result = run_with_early_stopping(
        _iter_boosting_rounds(spec, examples_df, training_stats.target_means, settings),
        training_stats.row_count,
    )
    return (
        PipelineScorer(
            spec,
            PipelineModel([*inputs.stages, assembler, *fit_result.model]),
            training_stats,
        ),
        fit_result,
    )
