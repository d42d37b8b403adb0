"""A neural network that learns embeddings for shops, products, hierarchy levels and promotion types end to end.

Each column's embedding dimension depends on its cardinality. Embeddings are stored in a distributed table with one
row per value, so no single process holds them all. Training uses iterative parameter mixing (McDonald, Hall and
Mann, 2010):

1. Rows are grouped into blocks of whole series, written once to buckets, and cached from there without a shuffle.
2. In each round, a block receives the embeddings of its own category values and the fixed-size layer weights.
3. The block updates both with a pass of mini-batch gradient descent over its rows.
4. Spark averages the results per value, weighted by row count. Partial aggregation runs before the shuffle, so a
   value that appears in every block does not become a hot key.

The trained network is a Spark ML ``PipelineModel`` and scores in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    lit,
)

from shelfcast import keys
from shelfcast.features import CATEGORICAL_INPUTS
from shelfcast.functions.vectors import with_matrix_product
from shelfcast.models.layers import (
    TrainingBlock,
    LayerWeights,
    NetworkSettings,
    run_adam_round,
)
from shelfcast.models.model import to_matrix
from shelfcast.models.pipelines import PipelineScorer
from shelfcast.models.specs import ModelSpec
from shelfcast.models.stages import CategoryEmbeddingModel, Stage
from shelfcast.models.stopping import (
    FitResult,
    TrainingRound,
    target_means,
    run_with_early_stopping,
    union_train_validation,
)
from shelfcast.operators.vocabulary import embedding_width
from shelfcast.shipping import ship_package
from shelfcast.sources.buckets import materialize_by
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_df

# During training, a category value's key is ``code * _N_COLUMNS + column index``. Each block emits its two mean
# losses and its layer weights in the same schema, under negative keys, so one aggregation averages everything.
_N_COLUMNS = len(CATEGORICAL_INPUTS)
_LOSS_KEYS, _FIRST_LAYER_KEY = (-1, -2), -3
_BLOCK_RESULT_SCHEMA = "key long, weight long, vector array<double>"

# Target number of blocks whose results a task pre-aggregates. Applies only if it leaves enough tasks per core.
_BLOCKS_PER_TASK, _TASKS_PER_CORE = 16, 3


@dataclass(frozen=True, eq=False)
class NetworkWeights:
    """The network parameters whose size does not grow with the data. ``widths`` are capped at 50."""

    widths: Mapping[str, int]
    means: np.ndarray
    spreads: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    layers: LayerWeights

    def standardized(self, numeric_features: pa.Array) -> np.ndarray:
        """Clip numeric features to the training range and convert them to z-scores."""
        return (
            to_matrix(numeric_features).clip(self.lowest, self.highest) - self.means
        ) / self.spreads

    def to_json(self) -> str:
        """Serialize the weights to JSON without loss of precision."""
        arrays = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }
        lists = {
            name: value.tolist()
            for name, value in (arrays | self.layers._asdict()).items()
        }
        return json.dumps({"widths": self.widths, "arrays": lists})

    @classmethod
    def from_json(cls, text: str) -> NetworkWeights:
        """Deserialize weights produced by ``to_json``."""
        payload = json.loads(text)
        arrays = {name: np.array(value) for name, value in payload["arrays"].items()}
        layers = LayerWeights(*map(arrays.pop, LayerWeights._fields))
        return cls(payload["widths"], **arrays, layers=layers)


class NetworkLayers(Stage, Transformer):
    """Adds a ``scores`` array, with one element per target, to rows that have ``numbers`` and embeddings."""

    weights_json = Param(
        Params._dummy(),
        "weights_json",
        "all weights but the vectors",
        TypeConverters.toString,
    )

    @classmethod
    def of(cls, weights: NetworkWeights) -> NetworkLayers:
        """Create the stage from trained weights."""
        return cls(list(weights.widths))._set(weights_json=weights.to_json())

    def weights(self) -> NetworkWeights:
        """Return the weights that the stage applies."""
        return NetworkWeights.from_json(self.getOrDefault(self.weights_json))

    def _transform(self, rows: DataFrame) -> DataFrame:
        weights = self.weights()
        layers, (_, embedding_dim) = weights.layers, weights.layers.blends.shape
        mean_sql, std_sql, min_sql, max_sql = (
            f"array({', '.join(f'{value!r}D' for value in values.tolist())})[place]"
            for values in (
                weights.means,
                weights.spreads,
                weights.lowest,
                weights.highest,
            )
        )
        # Cast to float first to match the precision of the features during training.
        z_score_sql = f"(least(greatest(double(float(value)), {min_sql}), {max_sql}) - {mean_sql}) / {std_sql}"
        embeddings_sql = (
            f"concat({', '.join(f'{name}_embedding' for name in weights.widths)})"
        )
        inputs = expr(
            f"concat(array(1D), transform(numbers, (value, place) -> {z_score_sql}), {embeddings_sql})"
        )

        blends = np.pad(layers.blends, [(1, embedding_dim), (0, 0)])
        first_layer = np.hstack(
            [blends, np.vstack([layers.hidden_bias, layers.hidden])]
        )
        projected_df = with_matrix_product(
            rows.withColumn("_inputs", inputs), "_sums", "_inputs", first_layer
        )
        interactions_sql = f"zip_with({embeddings_sql}, slice(_sums, 1, {embedding_dim}), (cell, blend) -> cell * blend)"
        relu_sql = f"transform(slice(_sums, {embedding_dim + 1}, {len(layers.hidden_bias)}), unit -> greatest(unit, 0D))"
        output_layer = np.vstack([layers.output_bias, layers.output])
        scored_df = with_matrix_product(
            projected_df,
            "scores",
            f"concat(_inputs, {interactions_sql}, {relu_sql})",
            output_layer,
        )
        return scored_df.drop("_inputs", "_sums")


class Network(PipelineScorer):
    """A trained network. Its last three stages look up the embeddings, apply the layers and add the predictions."""

    @property
    def embeddings(self) -> DataFrame:
        """The vocabulary table, with the learned ``embedding`` of each category value."""
        return self.pipeline.stages[-3].table

    @property
    def weights(self) -> NetworkWeights:
        """All learned parameters except the embeddings."""
        return self.pipeline.stages[-2].weights()

    def with_embeddings(self, embeddings: DataFrame) -> Network:
        """Return a copy with different embeddings, e.g. to reuse those of known products for their successors."""
        *input_stages, _, layers_stage, link_stage = self.pipeline.stages
        embedding_stage = CategoryEmbeddingModel.of(embeddings, self.weights.widths)
        return replace(
            self,
            pipeline=PipelineModel(
                [*input_stages, embedding_stage, layers_stage, link_stage]
            ),
        )


def _train_on_block(
    spec: ModelSpec,
    settings: NetworkSettings,
    round_no: int,
    weights: NetworkWeights,
    rows: pa.Table,
    sent: pa.Table,
) -> pa.Table:
    """Train on one block and return the losses before the update, plus the updated layers and embeddings.

    The extra pass after the final round only computes the losses.
    """
    rows = rows.sort_by("ticket").combine_chunks().to_batches()[0]
    max_width = max(weights.widths.values())
    unique_keys, key_indices = np.unique(
        rows["keys"].flatten().to_numpy().reshape(len(rows), -1), return_inverse=True
    )
    vectors = np.zeros((len(unique_keys), max_width))
    if len(sent):
        vectors[np.searchsorted(unique_keys, sent["key"].to_numpy())] = to_matrix(
            sent["vector"].combine_chunks()
        )
    flat_indices = [
        key_indices[:, [column]] * max_width + np.arange(width)
        for column, width in enumerate(weights.widths.values())
    ]
    block = TrainingBlock(
        weights.standardized(rows["numbers"]),
        np.hstack(flat_indices),
        to_matrix(rows["targets"]),
    )

    train_mask = ~rows["validates"].to_numpy(zero_copy_only=False)
    results = []
    losses = spec.losses(
        block.targets,
        spec.expected(weights.layers.scores(block.inputs(vectors.ravel()))),
    )
    for key, mask in zip(_LOSS_KEYS, (train_mask, ~train_mask)):
        results += (
            [(key, mask.sum(), np.full(max_width, losses[mask].mean()))]
            if mask.any()
            else []
        )
    if train_mask.any() and round_no <= spec.max_rounds:
        layers, new_vectors = run_adam_round(
            spec,
            settings,
            round_no,
            weights.layers,
            vectors.ravel(),
            block.rows(train_mask),
        )
        layer_chunks = np.pad(
            layers.flat(), (0, -len(layers.flat()) % max_width)
        ).reshape(-1, max_width)
        results += [
            (_FIRST_LAYER_KEY - idx, train_mask.sum(), chunk)
            for idx, chunk in enumerate(layer_chunks)
        ]
        counts = np.bincount(
            key_indices[train_mask].ravel(), minlength=len(unique_keys)
        )
        results += zip(
            unique_keys[counts > 0],
            counts[counts > 0],
            new_vectors.reshape(vectors.shape)[counts > 0],
        )
    return pa.table(dict(zip(("key", "weight", "vector"), map(list, zip(*results)))))


def _iter_training_rounds(
    spec: ModelSpec,
    settings: NetworkSettings,
    weights: NetworkWeights,
    vectors_df: DataFrame,
    blocks_df: DataFrame,
    n_tasks: int,
) -> Iterator[TrainingRound[tuple[NetworkWeights, DataFrame]]]:
    """Yield the weights and embedding table after each round. Each pass also computes the previous round's losses."""
    block_keys_df = materialize(
        blocks_df.select("block", explode("keys").alias("key")).distinct(), "routes"
    )
    mean_exprs = (
        f"sum(weight * vector[{idx}]) / sum(weight)"
        for idx in range(max(weights.widths.values()))
    )
    mean_vector = expr(f"array({', '.join(mean_exprs)}) AS vector")
    for round_no in range(spec.max_rounds + 1):
        train_block = partial(_train_on_block, spec, settings, round_no + 1, weights)
        block_vectors_df = block_keys_df.join(vectors_df, "key").repartition(
            n_tasks, "block"
        )
        cogrouped = blocks_df.groupBy("block").cogroup(
            block_vectors_df.groupBy("block")
        )
        results_df = cogrouped.applyInArrow(
            lambda rows, vectors: train_block(rows, vectors), _BLOCK_RESULT_SCHEMA
        )
        averaged_df = materialize(results_df.groupBy("key").agg(mean_vector), "mixed")
        shared_by_key = dict(averaged_df.filter("key < 0").collect())
        losses = [shared_by_key.pop(key, [None])[0] for key in _LOSS_KEYS]
        if round_no:
            yield TrainingRound(round_no, (weights, vectors_df), *losses)
        if round_no == spec.max_rounds:
            return
        flat_weights = np.concatenate(
            [shared_by_key[key] for key in sorted(shared_by_key, reverse=True)]
        )
        weights, vectors_df = replace(
            weights, layers=weights.layers.filled_from(flat_weights)
        ), averaged_df.filter("key >= 0")


def _init_weights(
    examples_df: DataFrame,
    value_counts: Mapping[str, int],
    base_scores: list[float],
    settings: NetworkSettings,
) -> NetworkWeights:
    cardinality_df = create_small_df(
        examples_df.sparkSession,
        value_counts.items(),
        "column_name string, value_count long",
    )
    widths = dict(
        cardinality_df.select("column_name", embedding_width("value_count")).collect()
    )
    summary = Summarizer.metrics("mean", "std", "min", "max").summary(
        array_to_vector("numbers")
    )
    means, stds, mins, maxs = map(
        np.array, examples_df.filter("NOT validates").select(summary).first()[0]
    )
    layers = LayerWeights.starting_from(
        base_scores, len(means), sum(widths.values()), settings
    )
    return NetworkWeights(
        widths, means, np.where(maxs > mins, stds, 1), mins, maxs, layers
    )


def _pad_vector(vector_col: str, width: int) -> Column:
    return expr(f"slice(concat({vector_col}, array_repeat(0D, {width})), 1, {width})")


def train_network(
    spec: ModelSpec,
    inputs: PipelineModel,
    rows: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    start: Network | None = None,
) -> tuple[Network, FitResult]:
    """Train a network and its embeddings on the rows that match the spec's condition, and keep the best round.

    Args:
        inputs: Fitted stages from ``fit_input_stages``.
        rows: Output of ``select_model_rows``. Rows flagged by ``validates`` are used only for early stopping.
        start: A network with the same targets to warm-start from, reusing its layers and widths. Known values keep
            their embedding even if their code has changed, new values start from zeros, and values that are no
            longer present are dropped.
    """
    ship_package(rows.sparkSession)
    *numeric_stages, indexer = inputs.stages
    key_exprs = (
        f"{name}_code * {_N_COLUMNS}L + {idx}"
        for idx, name in enumerate(CATEGORICAL_INPUTS)
    )
    rows = rows.filter(spec.applies())
    training_summary = training_rows, means = target_means(spec, rows)
    n_blocks = -(-training_rows // settings.block_rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_blocks, _TASKS_PER_CORE * n_cores), n_blocks // _BLOCKS_PER_TASK
    )
    # Join each split to its scaling ranges separately, because Spark loses bucketing information after a union.
    splits = (
        inputs.transform(rows.filter(condition))
        for condition in ("NOT validates", "validates")
    )
    examples_df = union_train_validation(*splits).selectExpr(
        f"pmod(xxhash64({', '.join(keys.SERIES_KEY)}), {n_blocks}) AS block",
        f"xxhash64({', '.join(keys.SERIES_DAY_KEY)}) AS ticket",
        f"array({', '.join(key_exprs)}) AS keys",
        "CAST(numbers AS array<float>)",
        "validates",
        *spec.targets,
    )
    examples_df = materialize_by(examples_df, "examples", ("block",), n_tasks)
    initial_weights = _init_weights(
        examples_df,
        indexer.value_counts(),
        list(map(spec.score_of, means.values())),
        settings,
    )
    column_idx = (
        array_position(lit(list(CATEGORICAL_INPUTS)), col("column_name")).cast("int")
        - 1
    )
    vocab_df = indexer.table.withColumn(
        "key", col("code").cast("long") * _N_COLUMNS + column_idx
    )
    vectors_df = create_small_df(
        rows.sparkSession, [], "key long, vector array<double>"
    )
    if start:
        # Use the new standardization statistics, because later dates fall entirely outside the previous range.
        initial_weights = replace(
            initial_weights, widths=start.weights.widths, layers=start.weights.layers
        )
        pretrained_df = vocab_df.join(
            start.embeddings.select(*indexer.key, "embedding"), list(indexer.key)
        )
        vectors_df = pretrained_df.select(
            "key",
            _pad_vector("embedding", max(initial_weights.widths.values())).alias(
                "vector"
            ),
        )

    assembled_df = examples_df.withColumn("targets", array(*spec.targets)).drop(
        *spec.targets
    )
    # Persisting keeps the lineage, so partitions on a lost executor can be recomputed.
    blocks_df = assembled_df.sortWithinPartitions("block").persist()
    try:
        fit = run_with_early_stopping(
            _iter_training_rounds(
                spec, settings, initial_weights, vectors_df, blocks_df, n_tasks
            ),
            training_rows,
        )
    finally:
        blocks_df.unpersist()

    weights, vectors_df = fit.model
    width = lit(list(weights.widths.values()))[column_idx]
    embedding = coalesce(
        F.slice("vector", 1, width), array_repeat(lit(0.0), width)
    ).alias("embedding")
    embeddings_df = materialize(
        vocab_df.join(vectors_df, "key", "left").select(
            *indexer.table.columns, embedding
        ),
        "embeddings",
    )
    prediction_exprs = (
        f"{spec.expected_sql(f'scores[{idx}]')} AS {name}"
        for idx, name in enumerate(spec.predicted)
    )
    link_stage = SQLTransformer(
        statement=f"SELECT *, {', '.join(prediction_exprs)} FROM __THIS__"
    )
    stages = [
        *numeric_stages,
        CategoryEmbeddingModel.of(embeddings_df, weights.widths),
        NetworkLayers.of(weights),
        link_stage,
    ]
    return Network(spec, PipelineModel(stages), training_summary), fit
