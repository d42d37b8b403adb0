"""Queries that train, evaluate, persist and apply the models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast import keys
from shelfcast.defaults import HOLDOUT, TRAINING_PERIOD, DEFAULT_YEAR
from shelfcast.errors import ValidationError
from shelfcast.jobs import end_to_end, planning, scoring
from shelfcast.jobs import models as jobs
from shelfcast.jobs.retraining import Retraining, retrain_on_drift
from shelfcast.models import evaluation
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.horizon import forecast_ahead
from shelfcast.models.importance import SIGNALS, permutation_importance
from shelfcast.models.inputs import Encoder, select_model_rows
from shelfcast.models.predictor import LinearPredictor, train_predictors
from shelfcast.models.specs import (
    BOOSTED_MODELS,
    DEMAND_MODELS,
    COUNT_REGRESSOR,
    NETWORK_MODELS,
    PLANNING_MODELS,
    SEQUENCE_MODEL,
    SHARDWISE_REGRESSOR,
    SELL_CLASSIFIER,
    ModelSpec,
)
from shelfcast.models.stopping import FitResult
from shelfcast.operators.outlook import with_planned_promotions
from shelfcast.periods import ONE_DAY, Period
from shelfcast.plans import upstream
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.tables import RawTables, create_small_df
from shelfcast.sources.warehouse import Warehouse

_SPLIT = jobs.SplitConfig()
_AUTUMN_RETRAINING = Retraining(
    training=Period.months("2024-10", "2024-11"), test=Period.months("2024-12")
)

# Penalties to compare, from weak to strong regularization. Each candidate may use the model's full round budget.
_CANDIDATE_PENALTIES = (0.02, 0.1, 0.5, 2.5)

_WEEK = timedelta(days=7)


def _stage_model_rows(
    spark: SparkSession, data_dir: str, period: Period = _SPLIT.span()
) -> DataFrame:
    return jobs.stage_model_rows(
        upstream.build_prepared_rows(
            RawTables(spark, data_dir), Period(end=period.end)
        ),
        period,
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _train_and_reload_forecaster(
    rows: DataFrame, specs: Sequence[ModelSpec] = DEMAND_MODELS
) -> Forecaster:
    warehouse = Warehouse.scratch(rows.sparkSession)
    jobs.train_demand_models(warehouse, rows, specs=specs)
    return jobs.load_forecaster(warehouse, specs)


def _forecast_with_stored_models(
    rows: DataFrame, specs: Sequence[ModelSpec]
) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    jobs.train_demand_models(warehouse, rows, specs=specs)
    return scoring.forecast_expected_sales(warehouse, specs, rows).read()


def _build_epoch_table(spark: SparkSession, fits: Mapping[int, FitResult]) -> DataFrame:
    epochs = [
        (
            shard,
            epoch.number,
            fit.training_rows,
            epoch.validation_loss,
            epoch is fit.kept,
        )
        for shard, fit in fits.items()
        for epoch in fit.rounds
    ]
    return create_small_df(
        spark,
        epochs,
        "shard int, epoch int, shard_rows bigint, validation_loss double, is_kept boolean",
    )


def _with_presave_predictions(
    scores: DataFrame, trained: Iterable[LinearPredictor], rows: DataFrame
) -> DataFrame:
    join_keys = ["model_name", "target", *keys.SERIES_DAY_KEY]
    presave_scores = _union_all(
        predictor.predict_by_target(rows, HOLDOUT) for predictor in trained
    )
    return scores.join(
        presave_scores.select(*join_keys, col("predicted").alias("predicted_before")),
        join_keys,
    )


def _predict_holdout(spec: ModelSpec, rows: DataFrame) -> DataFrame:
    (predictor,) = train_predictors([spec], _SPLIT.training_rows(rows))
    scored = predictor.predict(rows, HOLDOUT)
    return scored.select(
        *keys.SERIES_DAY_KEY,
        *spec.targets,
        *(f"{target}_predicted" for target in spec.targets),
    )


def _get_last_stock_day(tables: RawTables) -> date:
    last_day = tables["leftovers"].agg(F.max("oper_day")).first()[0]
    if last_day is None:
        raise ValidationError("there are no rows to learn from")
    return last_day


def _build_weekly_forecast_warehouse(
    tables: RawTables, origins: Sequence[date]
) -> Warehouse:
    """Build a scratch warehouse with a one-week forecast per origin, from models trained up to the earliest origin."""
    warehouse = Warehouse.scratch(tables.spark)
    history_period = Period(end=min(origins) + ONE_DAY)
    warehouse.enriched.replace(upstream.build_enriched_rows(tables))
    rows = select_model_rows(
        upstream.prepare_from_enriched(warehouse.enriched.read(history_period))
    )
    planning.train_planning_models(tables, warehouse, rows, min(origins))
    planning.forecast_coming_days(tables, warehouse, origins, days=_WEEK.days)
    return warehouse


def sell_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sale probability for each row of the held-out test month."""
    return _predict_holdout(SELL_CLASSIFIER, _stage_model_rows(spark, data_dir))


def count_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total, POS and promoted units for each row with sales in the held-out test month."""
    return _predict_holdout(COUNT_REGRESSOR, _stage_model_rows(spark, data_dir))


def demand_models_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, and compare their test-month loss per target with a constant baseline."""
    rows = _stage_model_rows(spark, data_dir)
    stages = jobs.train_demand_models(Warehouse.scratch(spark), rows).stages
    return _union_all(
        evaluation.scorecard(stage, _SPLIT.holdout_rows(rows)) for stage in stages
    ).selectExpr(
        "model_name",
        "target",
        "row_condition",
        "training_rows",
        "test_rows AS april_rows",
        "baseline_loss",
        "model_loss AS april_loss",
        "metric AS april_metric",
    )


def two_stage_forecast(
    spark: SparkSession, data_dir: str, period: Period = HOLDOUT
) -> DataFrame:
    """Score a period with the saved sell classifier and count regressor, and return the stored predictions."""
    rows = _stage_model_rows(spark, data_dir, _SPLIT.span().spanning(period))
    warehouse = Warehouse.scratch(spark)
    jobs.train_demand_models(warehouse, rows)
    scoring.forecast_months(warehouse, rows, period)
    return warehouse.predictions.read()


def nonlinear_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected sales for each row of the test month, with and without its planned promotion.

    The models are trained on the promotion plan and fit a separate promotion response for each product.
    """
    rows = _stage_model_rows(spark, data_dir)
    promo_plan = RawTables(spark, data_dir)["promo_plan"].filter(_SPLIT.span().holds())
    warehouse = Warehouse.scratch(spark)
    rows_with_promos = materialize(with_planned_promotions(rows, promo_plan), "planned")
    jobs.train_demand_models(warehouse, rows_with_promos, specs=PLANNING_MODELS)
    scoring.forecast_promotions(warehouse, rows, promo_plan)
    return warehouse.promotion_forecasts.read()


def learned_interactions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected sales for each row of the test month with boosted trees saved and reloaded by name."""
    return _forecast_with_stored_models(
        _stage_model_rows(spark, data_dir), BOOSTED_MODELS
    )


def embedding_network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected sales for each row of the test month with saved networks that use category embeddings."""
    return _forecast_with_stored_models(
        _stage_model_rows(spark, data_dir), NETWORK_MODELS
    )


def series_smoothing_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Return each stock series' best saved smoothing model, its training and test errors, and its next forecast."""
    warehouse = Warehouse.scratch(spark)
    jobs.fit_smoothing_models(RawTables(spark, data_dir), warehouse, test_from)
    return warehouse.smoothing_models.read()


def forecast_against_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model family's test-month error with naive lag and moving-average baselines."""
    rows = _stage_model_rows(spark, data_dir)
    train = partial(
        jobs.train_models,
        training=_SPLIT.training_rows(rows),
        validation=_SPLIT.validation_rows(rows),
    )
    spec_groups = (DEMAND_MODELS, BOOSTED_MODELS + NETWORK_MODELS)
    linear_models, nonlinear_models = run_concurrently(
        spark, (partial(train, specs) for specs in spec_groups)
    )
    return evaluation.against_naive_forecasts(
        Forecaster(*linear_models),
        _SPLIT.holdout_rows(rows),
        boosted_trees=Forecaster(*nonlinear_models[:2]),
        embedding_network=Forecaster(*nonlinear_models[2:]),
    )


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models' test-month predictions before and after a save/load round trip."""
    rows = _stage_model_rows(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    forecaster = jobs.train_demand_models(warehouse, rows)
    reloaded_scores = _union_all(
        stage.predict_by_target(rows, HOLDOUT)
        for stage in jobs.load_forecaster(warehouse).stages
    )
    return _with_presave_predictions(
        reloaded_scores, forecaster.stages, rows
    ).selectExpr(
        *keys.SERIES_DAY_KEY,
        "target",
        "model_name",
        "row_condition",
        "predicted_before",
        "predicted AS predicted_after",
    )


def early_stopping_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count regressor's losses per training round, flagging the round that was selected and saved."""
    _, fit = jobs.train_single_model(
        Warehouse.scratch(spark), COUNT_REGRESSOR, _stage_model_rows(spark, data_dir)
    )
    return create_small_df(
        spark,
        [
            (
                fit_round.number,
                fit.training_rows,
                fit_round.training_loss,
                fit_round.validation_loss,
                fit_round is fit.kept,
            )
            for fit_round in fit.rounds
        ],
        "round_no int, training_rows bigint, training_loss double, validation_loss double, is_kept boolean",
    )


def shardwise_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sell classifier incrementally over the shards and return its validation loss per epoch."""
    _, fits = jobs.train_on_shards(
        upstream.build_sharded_warehouse(RawTables(spark, data_dir), _SPLIT.span())
    )
    return _build_epoch_table(spark, fits)


def hidden_layer_shardwise_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an MLP sell classifier incrementally over the shards and return its validation loss per epoch."""
    _, fits = jobs.train_perceptron_on_shards(
        upstream.build_sharded_warehouse(RawTables(spark, data_dir), _SPLIT.span())
    )
    return _build_epoch_table(spark, fits)


def shardwise_count_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a count regressor incrementally over the shards and return its per-epoch losses on the scaled targets."""
    warehouse = upstream.build_sharded_warehouse(
        RawTables(spark, data_dir), _SPLIT.span()
    )
    predictor, fits = jobs.train_on_shards(warehouse, SHARDWISE_REGRESSOR)
    epochs = [
        (shard, fit, epoch) for shard, fit in fits.items() for epoch in fit.rounds
    ]
    holdout_rows = warehouse.normalized.read(HOLDOUT)
    encoded = predictor.encoder.transform_normalized(holdout_rows)
    losses = evaluation.mean_losses([epoch.model for _, _, epoch in epochs], encoded)
    baseline_loss = evaluation.constant_loss(
        SHARDWISE_REGRESSOR, warehouse.shards.read(), holdout_rows
    )
    return create_small_df(
        spark,
        [
            (
                shard,
                epoch.number,
                fit.training_rows,
                epoch.validation_loss,
                loss,
                baseline_loss,
                epoch is fit.kept,
            )
            for (shard, fit, epoch), loss in zip(epochs, losses)
        ],
        "shard int, epoch int, shard_rows bigint,"
        " validation_loss double, april_loss double, baseline_loss double, is_kept boolean",
    )


def sequence_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sale probability at the last step of each 30-row sequence that ends in the test month."""
    rows = _stage_model_rows(spark, data_dir, Period(end=HOLDOUT.end))
    predictor, _ = jobs.train_single_model(
        Warehouse.scratch(spark), SEQUENCE_MODEL, rows
    )
    return predictor.predict(rows, HOLDOUT).select(
        *keys.SERIES_DAY_KEY, "first_day", "is_sell", "is_sell_predicted"
    )


def stored_models_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test month with four saved models loaded by name, alongside their predictions before saving."""
    warehouse = upstream.build_sharded_warehouse(
        RawTables(spark, data_dir), _SPLIT.span()
    )
    rows = jobs.read_model_rows(warehouse, Period(end=HOLDOUT.end))
    forecaster, (sequence_model, _), (shardwise_model, _) = run_concurrently(
        spark,
        [
            lambda: jobs.train_demand_models(warehouse, rows),
            lambda: jobs.train_single_model(warehouse, SEQUENCE_MODEL, rows),
            lambda: jobs.train_on_shards(warehouse),
        ],
    )
    predictors = {
        predictor.spec.name: predictor
        for predictor in (*forecaster.stages, sequence_model, shardwise_model)
    }
    run_concurrently(
        spark,
        (
            partial(scoring.score_stored_model, warehouse, name, HOLDOUT)
            for name in predictors
        ),
    )
    scores = _union_all(warehouse.model_scores(name).read() for name in predictors)
    return _with_presave_predictions(scores, predictors.values(), rows)


def drift_retrain_run(
    spark: SparkSession, data_dir: str, plan: Retraining = _AUTUMN_RETRAINING
) -> DataFrame:
    """Evaluate the spring models and any drift-triggered autumn retrain on December, and report which are served."""
    warehouse = upstream.build_prepared_warehouse(RawTables(spark, data_dir))
    jobs.train_demand_models(warehouse, jobs.read_model_rows(warehouse, _SPLIT.span()))
    return retrain_on_drift(warehouse, plan)


def network_retrain_run(
    spark: SparkSession, data_dir: str, plan: Retraining = _AUTUMN_RETRAINING
) -> DataFrame:
    """Evaluate the spring networks on December before and after autumn fine-tuning, and report which are served."""
    warehouse = upstream.build_prepared_warehouse(RawTables(spark, data_dir))
    jobs.train_demand_models(
        warehouse, jobs.read_model_rows(warehouse, _SPLIT.span()), specs=NETWORK_MODELS
    )
    return retrain_on_drift(warehouse, plan, NETWORK_MODELS)


def signal_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's permutation importance on the test month, for each type of sell classifier.

    A signal is a feature group, such as weather or search interest. It is worth collecting if any model relies on it.
    """
    rows = _stage_model_rows(spark, data_dir)
    specs = (SELL_CLASSIFIER, BOOSTED_MODELS[0], NETWORK_MODELS[0])
    predictors = jobs.train_models(
        specs, _SPLIT.training_rows(rows), _SPLIT.validation_rows(rows)
    )
    compute_importance = partial(
        permutation_importance, rows=_SPLIT.holdout_rows(rows), groups=SIGNALS
    )
    importances = _union_all(
        run_concurrently(
            spark, (partial(compute_importance, model) for model in predictors)
        )
    )
    return importances.withColumnRenamed("input_name", "signal")


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each saved demand model's 48 input features on the test month."""
    rows = _stage_model_rows(spark, data_dir)
    holdout_rows = _SPLIT.holdout_rows(rows)
    stages = _train_and_reload_forecaster(rows).stages
    return _union_all(
        run_concurrently(
            spark,
            (partial(permutation_importance, stage, holdout_rows) for stage in stages),
        )
    )


def model_settings_search(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 4, 16)
) -> DataFrame:
    """Compare four sell classifier penalties, validating on the test month's first half and testing on the second."""
    rows = _stage_model_rows(spark, data_dir)
    encoded = (
        Encoder.fit(_SPLIT.training_rows(rows))
        .transform(rows)
        .select("oper_day", "is_sell", "inputs")
    )
    encoded = materialize(encoded, "encoded")
    periods = (
        TRAINING_PERIOD,
        Period(HOLDOUT.start, test_from),
        Period(test_from, HOLDOUT.end),
    )
    candidates = [
        replace(SELL_CLASSIFIER, penalty=penalty) for penalty in _CANDIDATE_PENALTIES
    ]
    return evaluation.search_settings(
        candidates, *(encoded.filter(period.holds()) for period in periods)
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sell classifier on each month from April onward, training on the preceding two months."""
    rows = select_model_rows(upstream.build_prepared_rows(RawTables(spark, data_dir)))
    results = evaluation.backtest(
        SELL_CLASSIFIER, rows, Period(HOLDOUT.start, DEFAULT_YEAR.end)
    )
    return results.drop("target").withColumnRenamed("metric", "accuracy")


def category_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved network's embeddings for every shop, product, hierarchy level and promotion type."""
    networks = _train_and_reload_forecaster(
        _stage_model_rows(spark, data_dir), NETWORK_MODELS
    ).stages
    return _union_all(
        network.embeddings.select(lit(network.spec.name).alias("model_name"), "*")
        for network in networks
    )


def category_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved linear model's interactions of category values with weekday, promotion, price and weather."""
    stages = _train_and_reload_forecaster(_stage_model_rows(spark, data_dir)).stages
    return _union_all(
        stage.responses().select(lit(stage.spec.name).alias("model_name"), "*")
        for stage in stages
    )


def week_ahead_forecast(
    spark: SparkSession, data_dir: str, origin: date | None = None
) -> DataFrame:
    """Forecast each series' expected sales for the seven days after ``origin`` (default: the last day of data).

    The week ending at ``origin`` is the validation set for early stopping; all earlier days are used for training.
    """
    tables = RawTables(spark, data_dir)
    origin = origin or _get_last_stock_day(tables)
    validation_period = Period.days(origin - _WEEK + timedelta(days=1), origin)
    training_period = Period(end=validation_period.start)
    enriched = upstream.materialize_enriched_rows(
        tables, Period(end=validation_period.end)
    )
    rows = jobs.stage_model_rows(
        upstream.prepare_from_enriched(enriched),
        training_period.spanning(validation_period),
    )
    stages = train_predictors(
        DEMAND_MODELS,
        rows.filter(training_period.holds()),
        rows.filter(validation_period.holds()),
    )
    return forecast_ahead(
        Forecaster(*stages), enriched, upstream.day_sheets(tables), origin, _WEEK.days
    )


def planned_week_forecast(
    spark: SparkSession, data_dir: str, origin: date | None = None
) -> DataFrame:
    """Return each series' stored week-ahead forecast, given the promotion plan and weather forecast."""
    tables = RawTables(spark, data_dir)
    return _build_weekly_forecast_warehouse(
        tables, [origin or _get_last_stock_day(tables)]
    ).planned_forecasts.read()


def horizon_backtest(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Compare the planned forecast's error with per-series moving-average baselines at each forecast horizon.

    Each of the last ``weeks`` weeks is forecast from the preceding day, by models trained on none of them. Prices
    are imputed once over all days, so a series with no price as of an origin may be backfilled with a later one.
    """
    tables = RawTables(spark, data_dir)
    last_day = _get_last_stock_day(tables)
    origins = [last_day - weeks_back * _WEEK for weeks_back in range(weeks, 0, -1)]
    return planning.report_horizon_errors(
        _build_weekly_forecast_warehouse(tables, origins), Period(start=origins[0])
    )


def receipts_to_forecast_run(
    spark: SparkSession, data_dir: str, stop_after: str = "enriched_panel_build"
) -> DataFrame:
    """Run the pipeline through ``stop_after``, resume it, and return the stored row counts per stage and month."""
    config = end_to_end.RunConfig(data_dir, create_scratch_folder(spark, "warehouse"))
    end_to_end.run_stages(spark, config, stop_after=stop_after)
    end_to_end.run_stages(spark, config)
    return end_to_end.stored_row_counts(spark, config)
