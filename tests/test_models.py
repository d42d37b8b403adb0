"""Tests for model training, persistence and scoring on a synthetic retail chain with level- and weekday-driven demand."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfcast import features, keys
from shelfcast.defaults import HOLDOUT, TRAINING_PERIOD
from shelfcast.errors import ValidationError
from shelfcast.jobs import models as jobs
from shelfcast.models.embeddings import compute_task_embeddings
from shelfcast.models.inputs import Encoder, select_model_rows
from shelfcast.models.sequences import build_sequence_samples
from shelfcast.models.specs import ModelSpec
from shelfcast.models.training import train
from shelfcast.plans import upstream
from shelfcast.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.rows import day, make_raw_tables, make_stock_series, values

SPLIT = jobs.SplitConfig()


def make_examples_df(spark, inputs, labels):
    rows = zip(np.asarray(inputs, float).tolist(), map(float, labels))
    return create_small_df(spark, rows, "inputs array<double>, y double")


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_training_converges_to_maximum_likelihood_weights(spark, family):
    rng = np.random.default_rng(0)
    inputs = np.column_stack([rng.normal(size=(4000, 2)), np.full(4000, 0.3)])
    inverse_link = (
        (lambda score: 1 / (1 + np.exp(-score))) if family == "binomial" else np.exp
    )
    true_means = inverse_link(inputs @ [0.8, -0.5, 0] + 0.2)
    labels = (
        rng.binomial(1, true_means) if family == "binomial" else rng.poisson(true_means)
    )

    spec = ModelSpec("planted", ("y",), "", family, max_rounds=8, penalty=0.01)
    ((intercept, *coefficients),) = train(
        spec, make_examples_df(spark, inputs, labels)
    ).model.weights
    assert coefficients == pytest.approx([0.8, -0.5, 0], abs=0.1)
    gradient = (
        inputs.T
        @ (labels - inverse_link(inputs @ coefficients + intercept))
        / len(labels)
    )
    assert gradient == pytest.approx([0, 0, 0], abs=1e-5)


def test_early_stopping_triggers_two_rounds_after_best_round(spark):
    spec = ModelSpec("toy", ("y",), "", "binomial", max_rounds=10)
    training_df = make_examples_df(spark, [[0], [1]], [0, 1])
    flipped_labels_df = make_examples_df(spark, [[0], [1]], [1, 0])
    fit = train(spec, training_df, flipped_labels_df)
    assert [result.number for result in fit.rounds] == [
        1,
        2,
        3,
    ] and fit.kept.number == 1

    warm_start_fit = train(
        spec, training_df, flipped_labels_df, start=fit.model, first_round=0
    )
    assert [result.number for result in warm_start_fit.rounds] == [
        0,
        1,
        2,
    ] and warm_start_fit.model == fit.model


def test_degenerate_training_sets(spark):
    spec = ModelSpec("toy", ("y",), "y < 5", "poisson", max_rounds=2)
    zero_labels_df = make_examples_df(spark, [[0], [1]], [0, 0])
    single_row_df = make_examples_df(spark, [[1]], [3])
    for df, expected in ((zero_labels_df, [0, 0]), (single_row_df, [3])):
        fit = train(spec, df, validation=df.filter("false"))
        assert [result.validation_loss for result in fit.rounds] == [None, None]
        assert values(fit.model.predict(df), "y_predicted") == pytest.approx(
            expected, abs=1e-6
        )
    with pytest.raises(ValidationError, match="no rows to learn from"):
        train(spec, make_examples_df(spark, [[1]], [9]))


def test_inputs_do_not_leak_same_day_or_future_sales(spark, tmp_path, trained):
    def build_inputs(dir_name, units_sold):
        tables = make_raw_tables(
            spark,
            tmp_path / dir_name,
            leftovers=make_stock_series(
                6,
                all_sales_count=[1, 0, 2, units_sold, units_sold],
                all_sales_amount=[1, 0, 2, units_sold, units_sold],
            ),
            purchases=[{}],
            positions=[{"quantity": units_sold}],
            loy_transactions=[{}],
            loy_discount_position=[{"action_type": "DISCOUNT"}],
        )
        return values(
            trained.forecaster.encoder.transform(
                select_model_rows(upstream.build_prepared_rows(tables))
            ),
            "inputs",
        )

    low_sales_inputs = build_inputs("quiet", 0)
    high_sales_inputs = build_inputs("busy", 19)
    assert (
        low_sales_inputs[:4] == high_sales_inputs[:4]
        and low_sales_inputs[4] != high_sales_inputs[4]
    )
    assert (
        len(low_sales_inputs[0]) > len(features.NUMERIC_INPUTS)
        and np.isfinite(high_sales_inputs).all()
    )


def test_refitting_encoder_on_modified_targets_changes_only_later_inputs(trained):
    def fit_and_encode(training_df):
        encoded_rows = values(
            Encoder.fit(training_df).transform(training_df), "oper_day", "inputs"
        )
        return np.array(
            [oper_day <= date(2024, 3, 5) for oper_day, _ in encoded_rows]
        ), np.array([inputs for _, inputs in encoded_rows])

    training_df = SPLIT.training_rows(trained.rows)
    flipped_targets = {
        name: expr(f"if(oper_day = '2024-03-05', 1 - is_sell, {name})")
        for name in features.TARGETS
    }
    (early_mask, original_inputs), (_, refitted_inputs) = fit_and_encode(
        training_df
    ), fit_and_encode(training_df.withColumns(flipped_targets))
    assert refitted_inputs[early_mask] == pytest.approx(
        original_inputs[early_mask], abs=1e-7
    )
    assert abs(refitted_inputs[~early_mask] - original_inputs[~early_mask]).max() > 0.01


def test_read_model_rows_includes_promotion_from_before_period_start(
    warehouse, trained
):
    warehouse.prepared.replace(upstream.prepare_from_enriched(trained.enriched))
    assert_same_rows(jobs.read_model_rows(warehouse, SPLIT.span()), trained.rows)


def test_encoder_is_fitted_on_training_rows_only(trained):
    encoder = trained.forecaster.encoder
    training_df = SPLIT.training_rows(trained.rows)
    assert_same_rows(
        encoder.ranges.select(*keys.SHOP_PRODUCT_KEY),
        training_df.select(*keys.SHOP_PRODUCT_KEY).distinct(),
    )
    row_counts_df = (
        compute_task_embeddings(encoder.vectors, "is_sell")
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("rows"))
    )
    assert dict(row_counts_df.collect()) == dict.fromkeys(
        features.CATEGORICAL_INPUTS, training_df.count()
    )


def test_gating_modes_scale_predicted_units(trained):
    holdout_df = SPLIT.holdout_rows(trained.rows)
    columns = ("is_sell", "is_sell_predicted", "till_count_predicted")
    label, probability, units = np.array(
        values(trained.forecaster.predict(holdout_df, "none"), *columns)
    ).T
    for gate, factor in (
        ("predicted", probability >= 0.5),
        ("expected", probability),
        ("actual", label),
    ):
        assert values(
            trained.forecaster.predict(holdout_df, gate), "till_count_predicted"
        ) == pytest.approx(units * factor)


def test_sequence_samples_are_time_ordered_and_do_not_cross_series(spark):
    day_offsets_by_shop = {1: (7, 0, 3, 2), 2: (7, 0)}
    rows = [
        (day(n), shop, "001", n % 2, [10.0 * shop + n, -n])
        for shop in day_offsets_by_shop
        for n in day_offsets_by_shop[shop]
    ]
    steps_df = create_small_df(
        spark,
        rows,
        "oper_day date, shop int, goods_code string, is_sell int, inputs array<double>",
    )
    samples = values(
        build_sequence_samples(steps_df, length=3), "first_day", "is_sell", "inputs"
    )
    assert (
        samples[1] == (day(2), 1, [[12, -2], [13, -3], [17, -7]]) and len(samples) == 2
    )


def test_sequence_model_learns_from_order_of_earlier_steps(spark):
    sequences = np.random.default_rng(0).normal(size=(1000, 5, 2))
    rows = zip(
        sequences.tolist(),
        (sequences[:, 1, 1] > sequences[:, 2, 1]).astype(int).tolist(),
    )
    samples_df = create_small_df(spark, rows, "inputs array<array<double>>, y int")
    model = train(
        ModelSpec("toy", ("y",), "", "binomial", max_rounds=5, sequence_length=5),
        samples_df,
    ).model
    assert model.predict(samples_df).filter("int(y_predicted > 0.5) = y").count() > 900
