"""Tests for JVM scoring, bucketed lookups, explanations, streaming and retraining across all model types."""

import re
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from shelfcast import features, keys
from shelfcast.defaults import HOLDOUT, SEED
from shelfcast.functions.vectors import with_matrix_product
from shelfcast.jobs import models as jobs
from shelfcast.models.layers import NetworkSettings
from shelfcast.models.network import train_network
from shelfcast.models.pipelines import fit_input_stages
from shelfcast.models.specs import BOOSTED_MODELS, NETWORK_MODELS, SELL_CLASSIFIER
from shelfcast.operators.ranking import shuffle_rank
from shelfcast.session import changed_settings, run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import conform_to_schema, create_small_df
from shelfcast.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import values
from tests.test_learners import SPLIT, mark_validation_rows, make_labelled_df

MODEL_SPECS = {
    "linear": SELL_CLASSIFIER,
    "trees": replace(BOOSTED_MODELS[0], max_rounds=2),
    "network": replace(NETWORK_MODELS[0], max_rounds=1),
    "count_network": replace(NETWORK_MODELS[1], max_rounds=1),
}
MODEL_TYPES = ["linear", "trees", "network"]


@pytest.fixture(scope="module")
def served(spark):
    """Train, save and reload each model type on synthetic demand that depends on the weekend and the product."""
    prepared_df = make_labelled_df(
        spark,
        "luck < 0.1 + 0.6 * weekend + 0.25 * (product % 2)",
        schemas.PREPARED.names,
    )
    df = materialize(conform_to_schema(prepared_df, schemas.PREPARED), "rows")
    warehouse = Warehouse.scratch(spark)
    trained = jobs.train_models(
        list(MODEL_SPECS.values()), SPLIT.training_rows(df), SPLIT.validation_rows(df)
    )

    def save_and_reload(model):
        return jobs.load_model(warehouse, jobs.store_model(warehouse, model).spec.name)

    loaded = run_concurrently(
        spark, (partial(save_and_reload, model) for model in trained)
    )
    models = {
        "trained": dict(zip(MODEL_SPECS, trained)),
        "loaded": dict(zip(MODEL_SPECS, loaded)),
    }
    return SimpleNamespace(
        rows=df, april=SPLIT.holdout_rows(df), warehouse=warehouse, **models
    )


def test_matrix_product_matches_hand_computed_values(spark):
    df = create_small_df(
        spark, [(1, [1.0, 2.0]), (2, [0.0, -1.0])], "id int, x array<double>"
    )
    result_df = with_matrix_product(
        df, "y", "x", np.array([[1.0, 2.0, 3.0], [10.0, 20.0, 30.0]])
    )
    assert result_df.columns == ["id", "x", "y"] and values(
        result_df, "y", by=("id",)
    ) == [[21, 42, 63], [-10, -20, -30]]


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_loaded_model_reproduces_scores_without_python_udfs(served, capsys, kind):
    trained = served.trained[kind]
    loaded = served.loaded[kind]
    scored_df = loaded.score(served.april)
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    assert_same_rows(scored_df, trained.score(served.april))
    assert (
        loaded.trained_on == trained.trained_on
        and loaded.trained_on.row_count == 80 * 60
    )


def test_saved_network_loads_as_pipeline_model_and_matches_training_forward_pass(
    served,
):
    spec = MODEL_SPECS["count_network"]
    weights = served.trained["count_network"].weights
    edge_cases = {
        "goods_code_1c": expr(
            "CASE shop WHEN 0 THEN NULL WHEN 1 THEN 'new' ELSE goods_code_1c END"
        )
    }
    edge_cases |= {
        "all_sales_count_ma_30": expr(
            "CASE shop WHEN 2 THEN 1e300 WHEN 3 THEN all_sales_count_ma_30 END"
        )
    }
    pipeline = PipelineModel.load(
        f"{served.warehouse.models(spec.name).require_current()}/pipeline"
    )
    scored_pdf = pipeline.transform(served.april.withColumns(edge_cases)).toPandas()
    embeddings = (
        np.stack(scored_pdf[f"{name}_embedding"])
        for name in features.CATEGORICAL_INPUTS
    )
    inputs = np.hstack(
        [weights.standardized(pa.array(scored_pdf.numbers)), *embeddings]
    )
    np.testing.assert_allclose(
        scored_pdf[spec.predicted],
        spec.expected(weights.layers.scores(inputs)),
        rtol=1e-10,
    )


@pytest.mark.parametrize("kind", ["trees", "network"])
def test_pipeline_prunes_buckets_and_does_not_shuffle_range_table(
    spark, served, capsys, kind
):
    model = served.loaded[kind]
    subset_df = served.april.where("shop = 1 AND goods_code = '7'")
    pruned_model = model.narrowed_to(
        subset_df.withColumn("shop", col("shop").cast("int"))
    )
    full_stage = model.pipeline.stages[0]
    pruned_stage = pruned_model.pipeline.stages[0]
    assert (
        sum("/table/" in path for path in pruned_stage.table.inputFiles())
        == 1
        < len(full_stage.table.inputFiles())
    )
    assert pruned_stage.table.count() == 1 and pruned_model.pipeline.stages[
        2
    ].table.count() == len(features.CATEGORICAL_INPUTS)
    assert_same_rows(pruned_model.score(subset_df), model.score(subset_df))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        full_stage.transform(served.april).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and plan.count("Exchange") == 1
        and "Bucketed: true" in plan
    )


def test_network_warm_start_preserves_embeddings_when_category_indices_change(served):
    def collect_product_embeddings(network):
        return dict(
            network.embeddings.where("column_name = 'goods_code_1c'")
            .select("value", "embedding")
            .collect()
        )

    initial_model = served.loaded["network"]
    zero_rate_settings = NetworkSettings(rate=0)
    df = served.rows.withColumn(
        "goods_code_1c", expr("if(goods_code = '0', 'new', goods_code_1c)")
    )
    network, _ = train_network(
        initial_model.spec,
        fit_input_stages(SPLIT.training_rows(df)),
        mark_validation_rows(df),
        zero_rate_settings,
        initial_model,
    )
    before = collect_product_embeddings(initial_model)
    after = collect_product_embeddings(network)
    assert (
        any(before.pop("0"))
        and not any(after.pop("new"))
        and after.keys() == before.keys()
    )
    np.testing.assert_allclose(
        [after[value] for value in before], list(before.values()), rtol=1e-6
    )
    np.testing.assert_allclose(
        network.weights.layers.flat(), initial_model.weights.layers.flat()
    )
