"""Queries that encode categorical features and split, shuffle and assemble training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from shelfcast import features, keys
from shelfcast.defaults import HOLDOUT, SEED, TRAINING_PERIOD
from shelfcast.functions.text import normalize_promotion_type
from shelfcast.jobs.datasets import save_vocabularies, write_training_shards
from shelfcast.models.export import build_training_sets
from shelfcast.models.specs import DEMAND_MODELS, ModelSpec
from shelfcast.models.stages import (
    CategoryIndexerModel,
    NumericAssembler,
    OneHotAssembler,
)
from shelfcast.operators import sampling, vocabulary
from shelfcast.periods import Period
from shelfcast.plans import upstream
from shelfcast.sources.ordered import with_storage_row_number
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse

_MODELLING_PERIOD = Period(TRAINING_PERIOD.start, HOLDOUT.end)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved vocabulary and integer codes of each categorical feature over the training and test months."""
    rows = upstream.build_normalized_rows(
        RawTables(spark, data_dir), features.CATEGORICAL_INPUTS, _MODELLING_PERIOD
    )
    return save_vocabularies(
        Warehouse.scratch(spark), rows, features.CATEGORICAL_INPUTS
    )


def encode_with_saved_codes(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Encode the categorical columns of every stock row with the vocabularies saved from the training months."""
    columns = features.STOCK_CATEGORIES
    stock = RawTables(spark, data_dir).stock(*columns)
    vocabularies = save_vocabularies(
        Warehouse.scratch(spark), stock.filter(TRAINING_PERIOD.holds()), columns
    )
    encoded = vocabulary.encode(stock, vocabularies, columns, strict=strict)
    return encoded.select(
        *keys.SERIES_DAY_KEY, *(f"{name}_code" for name in columns), "unseen_count"
    )


def embedding_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality and recommended embedding dimension of each categorical feature."""
    tables = RawTables(spark, data_dir)
    promotions = tables["loy_discount_position"].select(
        normalize_promotion_type().alias("action_type")
    )
    category_values = vocabulary.unpivot_categories(
        tables["leftovers"], features.STOCK_CATEGORIES
    ).union(
        vocabulary.unpivot_categories(
            promotions.filter("action_type <> ''"), ["action_type"]
        )
    )
    # Always count "no promotion" as a value, even if it appears in no discount row.
    count_exprs = (
        f"count_if(column_name = '{name}') + {int(name == 'action_type')} AS {name}"
        for name in features.CATEGORICAL_INPUTS
    )
    cardinalities = (
        category_values.distinct()
        .selectExpr(*count_exprs)
        .unpivot([], None, "column_name", "value_count")
    )
    return cardinalities.withColumn("width", vocabulary.embedding_width("value_count"))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary sizes and series counts, per month and overall, in a single scan."""
    column_groups = {
        **{name: (name,) for name in features.STOCK_CATEGORIES},
        "series": keys.SERIES_KEY,
    }
    return vocabulary.estimate_distinct_counts(
        RawTables(spark, data_dir)["leftovers"], column_groups
    )


def model_inputs(
    spark: SparkSession, data_dir: str, specs: Sequence[ModelSpec] = DEMAND_MODELS
) -> DataFrame:
    """Return category ``codes``, ``features`` and ``targets`` per model and normalized row matching its filter.

    This is the training set in a framework-agnostic format.
    """
    categories = features.CATEGORICAL_INPUTS
    columns = (*categories, *features.NUMERIC_INPUTS, *features.TARGETS)
    rows = upstream.build_normalized_rows(
        RawTables(spark, data_dir), columns, _MODELLING_PERIOD
    )
    vocabularies = save_vocabularies(Warehouse.scratch(spark), rows, categories)
    return build_training_sets(rows, vocabularies, specs)


def one_hot_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each normalized training and test row as a sparse ML vector, returned as its size, indices and values.

    One-hot encoding uses the vocabularies saved from the training months, so the test month has unseen values.
    """
    categories = features.CATEGORICAL_INPUTS
    columns = (*categories, *features.NUMERIC_INPUTS, "is_sell")
    rows = upstream.build_normalized_rows(
        RawTables(spark, data_dir), columns, _MODELLING_PERIOD
    )
    vocabularies = save_vocabularies(
        Warehouse.scratch(spark), rows.filter(TRAINING_PERIOD.holds()), categories
    )
    indexer = CategoryIndexerModel.of(vocabularies, categories)
    pipeline = PipelineModel(
        [
            NumericAssembler(features.NUMERIC_INPUTS),
            indexer,
            OneHotAssembler(categories),
        ]
    )
    return (
        pipeline.transform(rows)
        .withColumn("stored", unwrap_udt("features"))
        .selectExpr(
            *keys.SERIES_DAY_KEY,
            "is_sell",
            "stored.size AS slot_count",
            "stored.indices AS slots",
            "stored.values AS slot_values",
        )
    )


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the training rows, plus the test month's rows split into validation and test sets of exact size."""
    rows = RawTables(spark, data_dir).stock(*keys.SERIES_DAY_KEY)
    return sampling.split_by_time(rows, TRAINING_PERIOD, HOLDOUT, seed)


def approx_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hash the test month's rows into validation and test splits of about 5% that are stable as rows are added."""
    rows = (
        RawTables(spark, data_dir).stock(*keys.SERIES_DAY_KEY).filter(HOLDOUT.holds())
    )
    return rows.withColumn("split_name", sampling.assign_hash_split(seed))


def training_chunks(
    spark: SparkSession,
    data_dir: str,
    chunk_rows: int = sampling.CHUNK_ROWS,
    batch_rows: int = sampling.BATCH_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle all stock rows and split them into near-equal chunks, then into batches."""
    return sampling.split_into_chunks(
        RawTables(spark, data_dir).stock(*keys.SERIES_DAY_KEY),
        chunk_rows,
        batch_rows,
        seed,
    )


def training_shards_write(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Write the training shards and return each normalized training row's shard and position within it."""
    warehouse = upstream.build_normalized_warehouse(
        RawTables(spark, data_dir), TRAINING_PERIOD
    )
    write_training_shards(warehouse, TRAINING_PERIOD, seed)
    return with_storage_row_number(
        warehouse.shards.read().select(*keys.SERIES_DAY_KEY, "is_sell", "shard"),
        ["shard"],
    )
