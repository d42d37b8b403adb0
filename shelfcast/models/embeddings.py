"""Embeddings for every shop, product, hierarchy level and promotion type: the first layer of the linear models.

A category value's vector captures its sales relative to each series' recent averages, and how they respond to each
daily context feature: weekday, promotion, price, weather and holiday. Each element is a ridge-penalized Newton step
on the value's own rows, like the random coefficients of a mixed model (Zhang et al., 2016). The models take the
vector's dot product with the day's context features, so two products can respond in opposite directions.

Training rows get the vectors as of the end of the previous day, which prevents target leakage. Vectors are stored in
a table that Spark fits and joins; every value gets its own vector, regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from shelfcast.features import CATEGORICAL_INPUTS
from shelfcast.functions.calendar import date_features
from shelfcast.operators.joins import join_daily
from shelfcast.operators.vocabulary import (
    unpivot_categories,
    get_broadcastable_columns,
    with_vocabulary_fields,
)

_BASELINE_WEIGHTS = {
    "all_sales_count_lag_1": 0.1,
    "all_sales_count_ma_7": 0.55,
    "all_sales_count_ma_30": 0.35,
}
BASELINE_UNITS_SQL = " + ".join(
    [
        "0.1D",
        *(
            f"{weight}D * greatest({name}, 0)"
            for name, weight in _BASELINE_WEIGHTS.items()
        ),
    ]
)
"""Expected units from a series' history. If units are geometrically distributed, this is also the odds of a sale."""

CONTEXT_FEATURES = {
    "on_weekend": "double(weekend)",
    "on_promotion": "double(action_type <> '')",
    "price_rise": "2 * tanh(5 * coalesce(try_divide(price - price_ma_30, abs(price) + abs(price_ma_30)), 0))",
    "warmth": "tanh((temperature - 10) / 20)",
    "rain": "log1p(greatest(prcp, 0)) / 2",
    "on_holiday": "double(holiday)",
    "early_in_week": "day_of_week_sin * (1 - weekend)",
}

# Per task: a row's residual against the baseline, and its weight. The count residual is capped to limit bulk outliers.
TASKS = {
    "is_sell": (
        "is_sell - usual_units / (1 + usual_units)",
        "usual_units / pow(1 + usual_units, 2)",
    ),
    "count": (
        "is_sell * least(all_sales_count / (1 + usual_units) - 1, 3)",
        "double(is_sell)",
    ),
}
_VECTOR_WIDTH = 1 + len(CONTEXT_FEATURES)

# Ridge penalty: at this total row weight, a value's observed response is shrunk by half.
_PRIOR_WEIGHT = 30
# A series' moving averages absorb lasting level shifts, so only a fraction of a past shift carries forward.
_LEVEL_SHARE = 0.5

# Product attributes, whose combinations are shared by all shops.
_PRODUCT_COLUMNS = ("category", "goods_group", "subgroup", "goods_code_1c")
# Low-cardinality columns, whose daily vectors are broadcast up to MAX_BROADCAST_VECTORS per column.
_CHAIN_COLUMNS = ("shop", "action_type")
MAX_BROADCAST_VECTORS = 200_000

FINAL_VECTOR_DATE = date.max
"""Sentinel ``known_on`` date for the vectors fitted on all training days."""


def with_context_features(rows: DataFrame) -> DataFrame:
    """Add ``usual_units`` and the ``CONTEXT_FEATURES`` columns, replacing nulls with 0."""
    formulas = {"usual_units": BASELINE_UNITS_SQL, **CONTEXT_FEATURES}
    return rows.withColumns(
        {name: expr(f"coalesce({formula}, 0D)") for name, formula in formulas.items()}
    )


def fit_category_vectors(training: DataFrame) -> DataFrame:
    """Fit a point-in-time ``vector`` and ``row_count`` per ``column_name`` and ``value``.

    ``known_on`` is the next day on which the value occurs, or ``FINAL_VECTOR_DATE`` after its last occurrence.
    """
    sum_terms, vector_exprs = {"row_count": "1"}, []
    for task in TASKS:
        r, w = f"{task}_r", f"{task}_w"
        sum_terms |= {r: r, w: w}
        for z in CONTEXT_FEATURES:
            sum_terms |= {
                f"{r}_{z}": f"{r} * {z}",
                f"{w}_{z}": f"{w} * {z}",
                f"{w}_{z}_2": f"{w} * {z} * {z}",
            }
        means = {z: f"{w}_{z} / greatest({w}, 1e-9)" for z in CONTEXT_FEATURES}
        slopes = {
            z: f"({r}_{z} - {r} * {mean}) / ({w}_{z}_2 - {w}_{z} * {mean} + {_PRIOR_WEIGHT})"
            for z, mean in means.items()
        }
        mean_effect = " + ".join(f"{slopes[z]} * {means[z]}" for z in CONTEXT_FEATURES)
        vector_exprs += [
            f"{_LEVEL_SHARE}D * {r} / ({w} + {_PRIOR_WEIGHT}) - ({mean_effect})",
            *slopes.values(),
        ]

    residual_cols = {
        f"{task}_{suffix}": expr(sql)
        for task, exprs in TASKS.items()
        for suffix, sql in zip("rw", exprs)
    }
    # Each row feeds 47 sums for each of six values. Unless related rows share a partition, nearly all are shuffled.
    # Rebalance the few source columns by subgroup first so partial aggregation helps; Spark splits skewed subgroups.
    rebalanced_df = training.hint("rebalance", "subgroup")
    rows = with_context_features(
        rebalanced_df.withColumns(date_features())
    ).withColumns(residual_cols)
    window_sql = "PARTITION BY column_name, value ORDER BY oper_day"
    return (
        unpivot_categories(
            rows, CATEGORICAL_INPUTS, "oper_day", *CONTEXT_FEATURES, *residual_cols
        )
        .groupBy("column_name", "value", "oper_day")
        .agg(*(expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()))
        .selectExpr(
            "column_name",
            "value",
            f"lead(oper_day, 1, DATE'{FINAL_VECTOR_DATE}') OVER ({window_sql}) AS known_on",
            *(
                f"sum({name}) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS {name}"
                for name in sum_terms
            ),
        )
        .withColumn(
            "vector", expr(f"CAST(array({', '.join(vector_exprs)}) AS array<float>)")
        )
        .select("column_name", "value", "known_on", "row_count", "vector")
    )


def with_category_vectors(
    rows: DataFrame, vectors: DataFrame, last_training_day: date | None
) -> DataFrame:
    """Add an ``X_vector`` column for each categorical input X, null for unseen values.

    Rows up to ``last_training_day`` get point-in-time vectors, and all others get the final ones. Daily vectors quickly
    grow too large to broadcast, so product and hierarchy vectors are first joined to the distinct combinations and
    days, and then to the wide rows in one join instead of four. Broadcast joins come after that join, so their
    vectors are never shuffled with the rows.
    """
    if not last_training_day:
        return with_vocabulary_fields(
            rows,
            vectors.filter(f"known_on = DATE'{FINAL_VECTOR_DATE}'"),
            CATEGORICAL_INPUTS,
            "vector",
        )
    output_cols = [
        *(f"`{name}`" for name in rows.columns),
        *(f"{name}_vector" for name in CATEGORICAL_INPUTS),
    ]
    rows = rows.withColumn(
        "known_on",
        expr(
            f"if(oper_day <= DATE'{last_training_day}', oper_day, DATE'{FINAL_VECTOR_DATE}')"
        ),
    )
    if rows.isStreaming:
        return _with_daily_vectors(rows, vectors, *CATEGORICAL_INPUTS).selectExpr(
            *output_cols
        )

    # A struct join key is null-safe, so combinations containing nulls still match.
    product_key = struct(*_PRODUCT_COLUMNS).alias("_product")
    day_sets_df = rows.groupBy(*_PRODUCT_COLUMNS).agg(
        collect_set("known_on").alias("days")
    )
    product_days_df = day_sets_df.select(
        *_PRODUCT_COLUMNS, explode(sort_array("days")).alias("known_on")
    )
    product_vectors_df = _with_daily_vectors(
        product_days_df, vectors, *_PRODUCT_COLUMNS
    )
    product_vectors_df = product_vectors_df.select(
        product_key, "known_on", *(f"{name}_vector" for name in _PRODUCT_COLUMNS)
    )
    broadcast_cols = get_broadcastable_columns(
        vectors, _CHAIN_COLUMNS, MAX_BROADCAST_VECTORS
    )
    rows = _with_daily_vectors(
        rows, vectors, *(name for name in _CHAIN_COLUMNS if name not in broadcast_cols)
    ).select("*", product_key)
    rows = join_daily(rows, product_vectors_df, ["_product"], "known_on")
    for name in broadcast_cols:
        keyed_df = rows.selectExpr("*", f"string({name}) AS value")
        rows = keyed_df.join(
            broadcast(_select_daily_vectors(vectors, name)),
            ["value", "known_on"],
            "left",
        ).drop("value")
    return rows.selectExpr(*output_cols)


def _select_daily_vectors(vectors: DataFrame, name: str) -> DataFrame:
    return vectors.filter(f"column_name = '{name}'").selectExpr(
        "value", "known_on", f"vector AS {name}_vector"
    )


def _with_daily_vectors(
    rows: DataFrame, vectors: DataFrame, *columns: str
) -> DataFrame:
    for name in columns:
        column_vectors_df = _select_daily_vectors(vectors, name)
        rows = join_daily(
            rows.selectExpr("*", f"string({name}) AS value"),
            column_vectors_df,
            ["value"],
            "known_on",
        ).drop("value")
    return rows


def effect_sql(column: str, task: str) -> str:
    """Return SQL for the contribution of ``column`` to the task's score, given the row's context features."""
    offset = list(TASKS).index(task) * _VECTOR_WIDTH
    terms = (
        f"{column}_vector[{offset + i}] * {z}"
        for i, z in enumerate(["1D", *CONTEXT_FEATURES])
    )
    return f"coalesce({' + '.join(terms)}, 0D)"


def compute_weighted_embeddings(
    vectors: DataFrame, weights: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute each value's final ``bias`` and ``embedding``, with one coefficient per ``CONTEXT_FEATURES`` entry.

    Both are weighted sums over the tasks; ``weights`` maps each column to one weight per task.
    """
    weight_map = create_map(
        *(
            lit(item)
            for name, column_weights in weights.items()
            for item in (name, list(column_weights))
        )
    )
    task_weights = [weight_map[col("column_name")][task] for task in range(len(TASKS))]
    bias, *coefficients = (
        sum(
            weight * col("vector")[task * _VECTOR_WIDTH + i]
            for task, weight in enumerate(task_weights)
        )
        for i in range(_VECTOR_WIDTH)
    )
    final_df = vectors.filter(f"known_on = DATE'{FINAL_VECTOR_DATE}'")
    return final_df.select(
        "column_name",
        "value",
        "row_count",
        bias.alias("bias"),
        array(*coefficients).alias("embedding"),
    )


def compute_task_embeddings(vectors: DataFrame, task: str) -> DataFrame:
    """Return ``compute_weighted_embeddings`` for a single task, without any model weights applied."""
    return compute_weighted_embeddings(
        vectors,
        dict.fromkeys(CATEGORICAL_INPUTS, [float(name == task) for name in TASKS]),
    )
