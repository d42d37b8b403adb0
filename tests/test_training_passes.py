"""Tests that training scans the encoded rows once and keeps generated code small enough for JIT compilation."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from shelfcast.models import training
from shelfcast.models.specs import ModelSpec
from shelfcast.session import changed_settings, limit_codegen_method_size


def test_train_on_all_rows_reuses_blocks_for_both_fits(spark, monkeypatch):
    df = spark.range(0, 300, numPartitions=1).selectExpr(
        "date_add(DATE'2024-01-01', int(id % 50)) AS oper_day",
        "array(float(sin(id)), float(cos(id))) AS inputs",
        "int(sin(id) + cos(7 * id) > 0) AS y",
    )
    spec = ModelSpec("toy", ("y",), "", "binomial", max_rounds=2)
    blocks_spy = Mock(wraps=training._blocks)
    monkeypatch.setattr(training, "_blocks", blocks_spy)
    fit = training.train_on_all_rows(spec, df)
    assert (blocks_spy.call_count, fit.training_rows) == (1, 300)
    expected_fit = training.train(replace(spec, max_rounds=fit.kept.number), df)
    assert fit.model.weights[0] == pytest.approx(
        expected_fit.model.weights[0], abs=1e-5
    )


def test_codegen_method_limit_is_applied_temporarily_and_only_when_unset(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    with changed_settings(spark, {conf_key: "9000"}):
        with limit_codegen_method_size(spark):
            assert spark.conf.get(conf_key) == "9000"
        assert spark.conf.get(conf_key) == "9000"
        spark.conf.unset(conf_key)
        with limit_codegen_method_size(spark):
            with limit_codegen_method_size(spark):
                pass
            assert spark.conf.get(conf_key) == "8000"
        assert spark.conf.get(conf_key, None) is None


def test_models_trained_together_share_one_compressed_cache(spark, monkeypatch):
    df = spark.range(0, 4000, numPartitions=1).selectExpr(
        "array(float(sin(id % 9)), float(cos(id % 7))) AS inputs",
        "int(sin(id % 9) + cos(id % 5) > 0) AS y",
        "if(y = 1, 1 + id % 3, NULL) AS units",
        "id % 10 = 0 AS validates",
    )
    specs = [
        ModelSpec("whether", ("y",), "", "binomial", max_rounds=2),
        ModelSpec("how_much", ("units",), "y = 1", "poisson", max_rounds=2),
    ]
    separate_fits = [
        training.train(spec, df.filter("NOT validates"), df.filter("validates"))
        for spec in specs
    ]
    compressed_blocks = training._blocks(specs, df, [df.validates] * 2).collect()
    assert sum(len(block.cells) for block in compressed_blocks) < 4000
    blocks_spy = Mock(wraps=training._blocks)
    monkeypatch.setattr(training, "_blocks", blocks_spy)
    for joint_fit, separate_fit in zip(
        training.train_models(specs, df, df.validates), separate_fits, strict=True
    ):
        assert (joint_fit.training_rows, joint_fit.model.spec) == (
            separate_fit.training_rows,
            separate_fit.model.spec,
        )
        assert joint_fit.model.weights[0] == pytest.approx(
            separate_fit.model.weights[0], abs=1e-6
        )
    assert blocks_spy.call_count == 1
