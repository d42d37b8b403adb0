"""Tests for the boosted tree, embedding network, hidden-layer and sequence models on synthetic demand data."""

import itertools
import re
import subprocess
import sys
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

import shelfcast
from shelfcast import features
from shelfcast.defaults import HOLDOUT
from shelfcast.errors import ValidationError
from shelfcast.jobs import models as jobs
from shelfcast.models.boosting import train_trees
from shelfcast.models.inputs import MODEL_COLUMNS
from shelfcast.models.layers import LayerWeights, NetworkSettings
from shelfcast.models.model import LinearModel
from shelfcast.models.network import train_network
from shelfcast.models.pipelines import fit_input_stages
from shelfcast.models.sequences import score_sequences, build_sequence_samples
from shelfcast.models.specs import BOOSTED_MODELS, NETWORK_MODELS, ModelSpec
from shelfcast.models.stopping import (
    compute_train_validation_losses,
    union_train_validation,
)
from shelfcast.models.training import train
from shelfcast.plans import upstream
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.rows import day, values

SPLIT = jobs.SplitConfig()


def make_labelled_df(spark, label_expr, columns=MODEL_COLUMNS):
    """Build synthetic rows for 20 products in 4 shops over 90 days, labelled by the SQL expression `label_expr`."""
    base_df = spark.range(20 * 4 * 90, numPartitions=2).selectExpr(
        "id % 20 AS product",
        "id DIV 20 % 4 AS shop",
        "DATE'2024-02-01' + int(id DIV 80) AS oper_day",
        "string(product) AS goods_code",
        "string(product) AS goods_code_1c",
        "int(weekday(oper_day) > 4) AS weekend",
        "pmod(hash(id, 1), 1000) / 1e3 AS sell_ratio_lag_1",
        "pmod(hash(id, 2), 1000) / 50D AS all_sales_count_ma_30",
        "pmod(hash(id, 3), 100) / 1e2 AS luck",
        f"int({label_expr}) AS is_sell",
        *(f"double(is_sell) AS {name}" for name in features.COUNT_TARGETS),
    )
    return materialize(
        base_df.withColumns(
            {name: lit(0.0) for name in columns if name not in base_df.columns}
        ),
        "rows",
    )


def mark_validation_rows(rows):
    return union_train_validation(
        SPLIT.training_rows(rows), SPLIT.validation_rows(rows)
    )


def compute_accuracy(model, rows):
    return (
        model.predict(rows, HOLDOUT)
        .selectExpr("avg(double(int(is_sell_predicted >= 0.5) = is_sell))")
        .first()[0]
    )


def test_trees_learn_xor_of_each_feature_pair(spark):
    def compute_xor_accuracy(left, right):
        df = make_labelled_df(spark, f"({left}) <> ({right})")
        model, _ = train_trees(
            BOOSTED_MODELS[0],
            fit_input_stages(SPLIT.training_rows(df)),
            mark_validation_rows(df),
        )
        return compute_accuracy(model, df)

    conditions = ("weekend > 0", "sell_ratio_lag_1 > 0.5", "all_sales_count_ma_30 > 10")
    assert (
        min(
            run_concurrently(
                spark,
                (
                    partial(compute_xor_accuracy, *pair)
                    for pair in itertools.combinations(conditions, 2)
                ),
            )
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "learn, spec",
    [(train_trees, BOOSTED_MODELS[0]), (train_network, NETWORK_MODELS[0])],
)
def test_early_stopping_waits_two_rounds_and_keeps_best_model(spark, learn, spec):
    df = make_labelled_df(spark, "(weekend = 1) = (oper_day < '2024-04-01')")
    input_stages = fit_input_stages(SPLIT.training_rows(df))
    model, fit = learn(spec, input_stages, mark_validation_rows(df))
    assert (
        len(fit.rounds) == fit.kept.number + 2 < spec.max_rounds
        and fit.training_rows == 80 * 60
    )
    best_losses = (fit.kept.training_loss, fit.kept.validation_loss)
    assert compute_train_validation_losses(
        spec, model.score(mark_validation_rows(df))
    ) == pytest.approx(best_losses)
    with pytest.raises(ValidationError, match="no rows to learn from"):
        learn(
            replace(spec, condition="shop > 9"), input_stages, mark_validation_rows(df)
        )


def test_input_stages_do_not_leak_same_day_or_future_sales(trained):
    def collect_early_inputs(training_df):
        early_df = (
            fit_input_stages(training_df)
            .transform(training_df)
            .where("oper_day <= '2024-03-05'")
        )
        return values(
            early_df,
            "numbers",
            *(f"{name}_code" for name in features.CATEGORICAL_INPUTS),
        )

    sales_columns = ("all_sales_count", "till_count", "action_count", "sell_ratio")
    increased_sales_df = trained.enriched.withColumns(
        {
            name: expr(f"if(oper_day < '2024-03-05', {name}, {name} + 500)")
            for name in sales_columns
        }
    )
    modified_training_df = jobs.stage_model_rows(
        upstream.prepare_from_enriched(increased_sales_df), SPLIT.training
    )
    assert collect_early_inputs(modified_training_df) == collect_early_inputs(
        SPLIT.training_rows(trained.rows)
    )


@pytest.mark.parametrize("spec", NETWORK_MODELS, ids=lambda spec: spec.family)
def test_network_gradients_match_finite_differences(spec):
    rng = np.random.default_rng(0)
    n_targets = len(spec.targets)
    template_layers = LayerWeights.starting_from(
        [0.0] * n_targets, 2, 2, NetworkSettings(hidden_units=3)
    )
    n_weights = len(template_layers.flat())
    targets = rng.integers(2, size=(5, n_targets))
    numeric_inputs = rng.normal(size=(5, 2))
    params = rng.normal(0, 0.5, n_weights + 5 * 2)

    def unpack_params(flat_params):
        return template_layers.filled_from(flat_params), np.hstack(
            [numeric_inputs, flat_params[n_weights:].reshape(5, 2)]
        )

    def compute_loss(flat_params):
        layers, inputs = unpack_params(flat_params)
        scores = layers.scores(inputs)
        return (
            (np.logaddexp(0, scores) if spec.family == "binomial" else np.exp(scores))
            - targets * scores
        ).sum() / 5

    layers, inputs = unpack_params(params)
    weight_grads, embedding_grads = layers.gradients(spec, inputs, targets)
    numerical_grads = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    assert np.append(weight_grads.flat(), embedding_grads) == pytest.approx(
        numerical_grads, abs=1e-7
    )


def test_embeddings_separate_opposite_demand_patterns_regardless_of_partitioning(
    spark, warehouse
):
    # Every product sells on half of the days: even IDs mostly on weekends, odd IDs mostly on weekdays.
    df = make_labelled_df(
        spark,
        "luck < if(product % 2 = 0, if(weekend = 1, 0.95, 0.32), if(weekend = 1, 0.05, 0.68))",
    )
    spec = NETWORK_MODELS[0]
    settings = NetworkSettings(block_rows=2500)
    input_stages = fit_input_stages(SPLIT.training_rows(df))
    partitioned_dfs = (
        mark_validation_rows(df),
        mark_validation_rows(df).repartition(5),
    )
    (network, _), (repartitioned_network, _) = run_concurrently(
        spark,
        (
            partial(train_network, spec, input_stages, input_df, settings)
            for input_df in partitioned_dfs
        ),
    )
    assert_same_rows(network.embeddings, repartitioned_network.embeddings)

    jobs.store_model(warehouse, network)
    loaded_model = jobs.load_model(warehouse, spec.name)
    holdout_df = SPLIT.holdout_rows(df)
    assert_same_rows(loaded_model.score(holdout_df), network.score(holdout_df))
    scores_by_weekend = (
        loaded_model.score(holdout_df)
        .toPandas()
        .pivot_table("is_sell_predicted", "product", "weekend")
    )
    assert (
        (scores_by_weekend[1] - scores_by_weekend[0]) * np.resize([1, -1], 20) > 0.2
    ).all()

    product_embeddings_df = loaded_model.embeddings.where(
        "column_name = 'goods_code_1c'"
    ).withColumn("n", col("value").cast("int"))
    embeddings = np.array(values(product_embeddings_df, "embedding", by=("n",)))
    neighbours = np.linalg.norm(embeddings[:, None] - embeddings, axis=2).argsort(
        axis=1
    )[:, 1:4]
    assert (
        embeddings.shape == (20, 4)
        and (neighbours % 2 == np.arange(20)[:, None] % 2).all()
    )

    # The exported embedding fully represents a product: an unseen product given product 0's embedding gets its scores.
    remapped_value = expr(
        "if(column_name = 'goods_code_1c' AND value = '0', 'new', value)"
    )
    remapped_model = loaded_model.with_embeddings(
        loaded_model.embeddings.withColumn("value", remapped_value)
    )
    known_df = holdout_df.where("product = 0")
    unseen_df = known_df.withColumn("goods_code_1c", lit("new"))
    known_scores, remapped_scores, unseen_scores = (
        values(model.score(input_df), "is_sell_predicted")
        for model, input_df in (
            (loaded_model, known_df),
            (remapped_model, unseen_df),
            (loaded_model, unseen_df),
        )
    )
    assert remapped_scores == pytest.approx(
        known_scores
    ) and unseen_scores != pytest.approx(known_scores, abs=0.05)


def test_network_round_shuffles_embeddings_but_not_training_rows(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(rows, label):
        if label == "mixed":
            rows.explain()
        return materialize(rows, label)

    df = make_labelled_df(spark, "weekend = 1")
    monkeypatch.setattr("shelfcast.models.network.materialize", explain_and_materialize)
    spec = replace(NETWORK_MODELS[0], max_rounds=1)
    input_stages = fit_input_stages(SPLIT.training_rows(df))
    train_network(
        spec, input_stages, mark_validation_rows(df), NetworkSettings(block_rows=2000)
    )
    cogroup_subplans = re.findall(
        r"FlatMapCoGroupsInArrow(.*?)InMemoryTableScan",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert len(cogroup_subplans) == 2 and not any(
        "Exchange" in subplan for subplan in cogroup_subplans
    )


def test_stored_trees_score_identically_in_another_process_without_python_udfs(
    spark, warehouse, trained, capsys
):
    spec = replace(BOOSTED_MODELS[1], max_rounds=2)
    (model,) = jobs.train_models(
        [spec], SPLIT.training_rows(trained.rows), SPLIT.validation_rows(trained.rows)
    )
    jobs.store_model(warehouse, model)
    warehouse.prepared.replace(upstream.prepare_from_enriched(trained.enriched))
    script = f"""
from shelfcast.defaults import HOLDOUT
from shelfcast.jobs.scoring import score_stored_model
from shelfcast.session import get_session
from shelfcast.sources.warehouse import Warehouse

spark = get_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
score_stored_model(Warehouse(spark, {warehouse.root!r}), {spec.name!r}, HOLDOUT)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(shelfcast.__file__).parents[1],
        check=True,
        timeout=300,
    )
    expected_df = model.predict_by_target(trained.rows, HOLDOUT).drop("row_condition")
    assert_same_rows(warehouse.model_scores(spec.name).read(), expected_df)

    jobs.load_model(warehouse, spec.name).score(trained.rows).explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)


@pytest.mark.parametrize(
    "family, targets", [("binomial", ("y",)), ("poisson", ("y", "z"))]
)
def test_score_sequences_matches_explicit_samples_using_one_window_and_no_collect_list(
    spark, capsys, family, targets
):
    rng = np.random.default_rng(0)
    day_shop_keys = [
        (day(3 * n), shop)
        for shop, n_days in enumerate([3, 4, 25])
        for n in range(n_days)
    ]
    rows = [(*key, "001", rng.normal(size=3).tolist()) for key in day_shop_keys]
    steps_df = create_small_df(
        spark, rows, "oper_day date, shop int, goods_code string, inputs array<double>"
    )
    spec = ModelSpec("toy", targets, "", family, max_rounds=1, sequence_length=4)
    model = LinearModel(
        spec, rng.normal(0, 0.3, (len(targets), 1 + 4 * 3)).tolist(), 0, []
    )

    scored_df = score_sequences(model, steps_df)
    scored_df.explain()
    plan_operators = re.findall(
        "Window |Exchange|ArrowEvalPython|collect_list", capsys.readouterr().out
    )
    assert plan_operators == ["Window ", "Exchange"]
    assert_same_rows(
        scored_df, model.predict(build_sequence_samples(steps_df, 4)).drop("inputs")
    )
    assert (
        scored_df.count() == 1 + 22
        and score_sequences(model, steps_df.limit(0)).isEmpty()
    )
