"""Encode prepared rows as the fixed-length ``inputs`` feature array used by the models.

The array contains:

* the 42 numeric features, min-max scaled by the training range of each shop and product;
* log-transformed recent unit sales, which capture the level of a series even if it is new;
* the day's context features, and interactions of the main ones with each other and with that level;
* for each of the six categorical features, the effect of its category vector in that context.

Scaling ranges and category vectors are lookup tables joined to the rows, so the size of the array, and
therefore of the model, does not depend on the number of products.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfcast import features, keys
from shelfcast.errors import NotStoredError, ValidationError
from shelfcast.functions.calendar import date_features
from shelfcast.functions.text import normalize_promotion_type
from shelfcast.models import embeddings
from shelfcast.operators import scaling
from shelfcast.operators.joins import prefilter_by_keys, should_prefilter
from shelfcast.operators.series import series_window
from shelfcast.operators.vocabulary import unpivot_categories
from shelfcast.session import run_concurrently
from shelfcast.sources import files, schemas
from shelfcast.sources.buckets import BucketedTable
from shelfcast.sources.scratch import materialize

SCALED_INPUTS = tuple(
    name for name in features.NUMERIC_INPUTS if name in features.SCALED_COLUMNS
)

MODEL_COLUMNS = tuple(
    name
    for name in dict.fromkeys(
        (
            *keys.SERIES_DAY_KEY,
            *features.CATEGORICAL_INPUTS,
            *features.NUMERIC_INPUTS,
            *features.TARGETS,
        )
    )
    if name not in features.DATE_FEATURES
)
"""The prepared columns required for training and scoring."""

# Unscaled, unbounded rate features, mapped to the value that represents 100%.
_RATE_UNITS = {
    "returns_rate_lag_1": 1,
    "all_sales_count_growth_rate_1": 100,
    "all_sales_count_growth_rate_7": 100,
}
_INTERACTION_TERMS = ("ln(usual_units) / 2", "on_weekend", "on_promotion", "price_rise")


def _numeric_input_formula(name: str) -> tuple[float, str]:
    if name in SCALED_INPUTS:
        return 0.15, f"{name}_scaled"
    if name in _RATE_UNITS:
        return (
            0.2,
            f"least(greatest(coalesce({name} / {_RATE_UNITS[name]}, 0D), -2D), 2D)",
        )
    return 0.1 if "month" in name else 0.7, f"coalesce({name}, 0)"


def _input_formulas() -> list[tuple[float, str]]:
    """Return each feature's scale factor and SQL expression. A smaller factor means stronger regularization."""
    formulas = list(map(_numeric_input_formula, features.NUMERIC_INPUTS))
    for sales_col in ("all_sales_count", "till_count"):
        formulas += [
            (0.3, f"ln(greatest({sales_col}_lag_{lag}, 0) + 1)")
            for lag in features.LAGS[sales_col]
        ]
        # Each moving average gets two log transforms: one separates slow sellers, the other fast sellers.
        for scale, moving_avg in (
            (0.2, f"greatest({sales_col}_ma_7, 0)"),
            (0.3, f"greatest({sales_col}_ma_30, 0)"),
        ):
            formulas += [
                (scale, f"ln({moving_avg} + 0.1D)"),
                (scale, f"2 * ln({moving_avg} + 2)"),
            ]
    return [
        *formulas,
        *((1.0, name) for name in embeddings.CONTEXT_FEATURES),
        *(
            (0.2, f"{first} * {second}")
            for first, second in combinations(_INTERACTION_TERMS, 2)
        ),
        *(
            (1.0, embeddings.effect_sql(name, task))
            for name in features.CATEGORICAL_INPUTS
            for task in embeddings.TASKS
        ),
        (1.0, "ln(usual_units)"),
        (1.0, "ln(1 + usual_units)"),
    ]


def extract_effect_weights(weights: Sequence[float]) -> dict[str, list[float]]:
    """Extract each categorical feature's per-task effect weights from a target's weights, at the latest time step."""
    weight_by_sql = {
        sql: scale * weight
        for (scale, sql), weight in zip(_input_formulas()[::-1], weights[::-1])
    }
    return {
        name: [
            weight_by_sql[embeddings.effect_sql(name, task)]
            for task in embeddings.TASKS
        ]
        for name in features.CATEGORICAL_INPUTS
    }


def select_model_rows(prepared_df: DataFrame) -> DataFrame:
    """Select the model columns, with ``action_type`` lagged by one row within each series.

    A row's own promotion comes from that day's receipts, so using it would leak the label.
    Include the days before the period of interest so that its first day has a previous row.
    """
    previous_action = F.lag(normalize_promotion_type(), default="").over(
        series_window()
    )
    return prepared_df.select(*MODEL_COLUMNS).withColumn("action_type", previous_action)


def get_feature_columns(name: str) -> tuple[str, ...]:
    """Return the columns that represent one of the 48 features in the output of ``with_scaled_features``."""
    if name in features.CATEGORICAL_INPUTS:
        return name, f"{name}_vector"
    return (name, f"{name}_scaled") if name in SCALED_INPUTS else (name,)


def with_scaled_features(rows: DataFrame, *, already_scaled: bool = False) -> DataFrame:
    """Add the date features, and ``X_scaled`` for each scaled feature X, to rows joined with their ranges.

    Products without ranges default to 0.5. Values are clipped to [0, 1] so no single feature dominates a prediction.
    """
    scaled_exprs = {
        name: name if already_scaled else scaling.min_max_scale_sql(name)
        for name in SCALED_INPUTS
    }
    clipped_exprs = {
        f"{name}_scaled": f"least(greatest(coalesce({sql}, 0.5D), 0D), 1D)"
        for name, sql in scaled_exprs.items()
    }
    return rows.withColumns(
        {name: expr(sql) for name, sql in clipped_exprs.items()} | date_features()
    )


def with_input_array(scaled_df: DataFrame) -> DataFrame:
    """Add ``inputs`` to ``with_scaled_features`` output that already has its category vectors. Requires no join."""
    values = ", ".join(f"float({scale}D * {sql})" for scale, sql in _input_formulas())
    # The no-op lambda excludes this wide projection from whole-stage code generation, which would fuse it with
    # the upstream joins into one method too large for the JVM to compile.
    empty_array = "filter(array(float(usual_units)), value -> false)"
    return embeddings.with_context_features(scaled_df).withColumn(
        "inputs", expr(f"concat(array({values}), {empty_array})")
    )


def _mask_promotions(normalized_df: DataFrame) -> DataFrame:
    """Blank out ``action_type``: the normalized panel holds the same-day promotion, which would leak the label."""
    return normalized_df.withColumn("action_type", lit(""))


@dataclass(frozen=True)
class Encoder:
    """Scaling ranges and category vectors fitted on a model's training data.

    Attributes:
        fit_id: Identical across copies of an encoder, so models that share it only encode their input once.
        normalized: Whether the model was trained on the normalized panel and sees only scaled values.
        last_training_day: Rows up to this day use vectors fitted on earlier days only. ``None`` after ``finished``.
        folder: The folder the encoder was loaded from, if any.
    """

    ranges: DataFrame
    vectors: DataFrame
    fit_id: str
    normalized: bool = False
    last_training_day: date | None = None
    folder: str | None = None

    @classmethod
    def fit(
        cls, training: DataFrame, normalized_by: DataFrame | None = None
    ) -> Encoder:
        """Fit on ``select_model_rows`` output, or on normalized rows if their ranges are passed as ``normalized_by``."""
        normalized = normalized_by is not None
        rows = _mask_promotions(training) if normalized else training
        ranges, vectors, last_day = run_concurrently(
            rows.sparkSession,
            [
                lambda: (
                    normalized_by
                    if normalized
                    else materialize(scaling.fit_ranges(rows, SCALED_INPUTS), "ranges")
                ),
                lambda: materialize(
                    embeddings.fit_category_vectors(rows), "vectors", ("column_name",)
                ),
                lambda: rows.agg(F.max("oper_day")).first()[0],
            ],
        )
        if last_day is None:
            raise ValidationError("there are no rows to learn from")
        return cls(ranges, vectors, uuid.uuid4().hex, normalized, last_day)

    def finished(self) -> Encoder:
        """Return the encoder used for saving and inference, which applies the final vectors to all dates."""
        return replace(self, last_training_day=None)

    def narrowed_to(self, rows: DataFrame) -> Encoder:
        """Filter a loaded encoder to the products and categories in a small DataFrame, reading only their buckets."""
        spark, row_count = rows.sparkSession, rows.count()
        ranges_table, vectors_table = _get_encoder_tables(
            spark, self.folder, self.ranges.columns
        )
        values_df = unpivot_categories(rows, features.CATEGORICAL_INPUTS)
        n_columns = len(features.CATEGORICAL_INPUTS)
        ranges_df, vectors_df = self.ranges, self.vectors
        if should_prefilter(row_count * n_columns):
            vectors_df = prefilter_by_keys(
                vectors_table.buckets_of(values_df),
                values_df,
                vectors_table.key,
                row_count * n_columns,
            )
        if should_prefilter(row_count):
            ranges_df = prefilter_by_keys(
                ranges_table.buckets_of(rows), rows, ranges_table.key, row_count
            )
        return replace(self, ranges=ranges_df, vectors=vectors_df)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join the ranges and final category vectors without encoding, for rows whose features will still change."""
        return scaling.with_ranges(
            embeddings.with_category_vectors(rows, self.vectors, None),
            self.ranges,
            SCALED_INPUTS,
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``inputs`` to the output of ``select_model_rows``. Supports streaming DataFrames."""
        if self.normalized:
            return self.transform_normalized(
                scaling.scale(rows, self.ranges, SCALED_INPUTS)
            )
        if self.last_training_day:
            # Join ranges first: they repeat within a series, so unlike daily vectors they add little shuffle data.
            with_ranges = scaling.with_ranges(rows, self.ranges, SCALED_INPUTS)
            joined_df = embeddings.with_category_vectors(
                with_ranges, self.vectors, self.last_training_day
            )
        else:
            joined_df = self.attach(rows)
        return with_input_array(with_scaled_features(joined_df)).select(
            *rows.columns, "inputs"
        )

    def transform_normalized(self, rows: DataFrame) -> DataFrame:
        """Add ``inputs`` to rows of the normalized panel."""
        with_vectors = embeddings.with_category_vectors(
            _mask_promotions(rows), self.vectors, self.last_training_day
        )
        return with_input_array(
            with_scaled_features(with_vectors, already_scaled=True)
        ).select(*rows.columns, "inputs")

    def save(self, folder: str) -> None:
        """Save the ranges and the final vectors to ``folder``."""
        spark = self.ranges.sparkSession
        final_vectors = self.vectors.filter(
            f"known_on = DATE'{embeddings.FINAL_VECTOR_DATE}'"
        )
        ranges_table, vectors_table = _get_encoder_tables(
            spark, folder, self.ranges.columns
        )
        run_concurrently(
            spark,
            [
                lambda: ranges_table.write(self.ranges),
                lambda: vectors_table.write(final_vectors),
            ],
        )
        metadata = {
            "fit_id": self.fit_id,
            "normalized": self.normalized,
            "range_columns": self.ranges.columns,
        }
        files.write_json(
            spark, f"{folder}/encoder.json", metadata | {"inputs": _input_formulas()}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoder:
        """Load the encoder from ``folder``. Raises ``ValidationError`` if its feature definitions are out of date."""
        if not files.exists(spark, f"{folder}/encoder.json"):
            raise NotStoredError(f"no encoder is stored in {folder}")
        metadata = files.read_json(spark, f"{folder}/encoder.json")
        if list(map(tuple, metadata["inputs"])) != _input_formulas():
            raise ValidationError(
                f"the model in {folder} was trained on other inputs; train it again"
            )
        ranges_table, vectors_table = _get_encoder_tables(
            spark, folder, metadata["range_columns"]
        )
        return cls(
            ranges_table.read(),
            vectors_table.read(),
            metadata["fit_id"],
            metadata["normalized"],
            folder=folder,
        )


def _get_encoder_tables(
    spark: SparkSession, folder: str, range_columns: list[str]
) -> tuple[BucketedTable, BucketedTable]:
    return (
        BucketedTable(
            spark,
            f"{folder}/ranges",
            schemas.select_fields(schemas.RANGES, *range_columns),
            keys.SHOP_PRODUCT_KEY,
        ),
        BucketedTable(
            spark,
            f"{folder}/vectors",
            schemas.CATEGORY_VECTORS,
            ("column_name", "value"),
        ),
    )
