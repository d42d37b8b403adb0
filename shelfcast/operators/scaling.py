"""Min-max feature scaling per shop and product.

Ranges are stored in a table with one row per shop and product and the columns ``X_min`` and ``X_max`` for each
feature ``X``. The table grows with the assortment, so it is always joined and never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, log1p

from shelfcast import features, keys
from shelfcast.functions.calendar import date_features
from shelfcast.functions.text import normalize_promotion_type

# Added to denominators to avoid division by zero, so a constant feature scales to 0.
EPSILON = 1e-8

# Retraining is needed when the relative change in a bound exceeds this threshold.
DRIFT_THRESHOLD = 0.1


def _bound_columns(columns: Sequence[str]) -> list[str]:
    return [f"{name}_{bound}" for name in columns for bound in ("min", "max")]


def _range_width_sql(name: str) -> str:
    return f"({name}_max - {name}_min + {EPSILON}D)"


def fit_ranges(
    rows: DataFrame, columns: Sequence[str] = features.SCALED_COLUMNS
) -> DataFrame:
    """Compute each column's min and max per shop and product, ignoring nulls. ``rows`` may be a streaming DataFrame."""
    bounds = (
        f"double({bound}({name})) AS {name}_{bound}"
        for name in columns
        for bound in ("min", "max")
    )
    return rows.groupBy(*keys.SHOP_PRODUCT_KEY).agg(*map(expr, bounds))


def merge_ranges(
    saved: DataFrame, batch: DataFrame, columns: Sequence[str] = features.SCALED_COLUMNS
) -> DataFrame:
    """Merge two range tables into ranges that cover both. The merge is idempotent and never narrows a range."""
    bounds = (
        f"{bound}({name}_{bound}) AS {name}_{bound}"
        for name in columns
        for bound in ("min", "max")
    )
    return (
        saved.unionByName(batch).groupBy(*keys.SHOP_PRODUCT_KEY).agg(*map(expr, bounds))
    )


def classify_pair_origins(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """Label each shop-product pair in either table with its ``origin``: ``saved``, ``batch`` or ``both``."""
    tagged = saved.selectExpr(*keys.SHOP_PRODUCT_KEY, "true AS is_saved").union(
        batch.selectExpr(*keys.SHOP_PRODUCT_KEY, "false")
    )
    origin_sql = "CASE WHEN bool_and(is_saved) THEN 'saved' WHEN bool_or(is_saved) THEN 'both' ELSE 'batch' END"
    return tagged.groupBy(*keys.SHOP_PRODUCT_KEY).agg(expr(origin_sql).alias("origin"))


def unpivot_ranges(
    ranges: DataFrame, columns: Sequence[str] = features.SCALED_COLUMNS
) -> DataFrame:
    """Unpivot to one row per shop, product and feature, with ``column_name``, ``min_value`` and ``max_value``."""
    passthrough_columns = [
        name
        for name in ranges.columns
        if name not in (*keys.SHOP_PRODUCT_KEY, *_bound_columns(columns))
    ]
    stack_args = ", ".join(f"'{name}', {name}_min, {name}_max" for name in columns)
    stack_sql = (
        f"stack({len(columns)}, {stack_args}) AS (column_name, min_value, max_value)"
    )
    return ranges.selectExpr(*keys.SHOP_PRODUCT_KEY, stack_sql, *passthrough_columns)


def with_ranges(
    rows: DataFrame, ranges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join the bounds of ``columns`` on shop and product, and flag matched rows with ``known_series``."""
    bounds = ranges.selectExpr(
        *keys.SHOP_PRODUCT_KEY, *_bound_columns(columns), "true AS known_series"
    )
    return (
        rows.drop("known_series")
        .join(bounds, list(keys.SHOP_PRODUCT_KEY), "left")
        .fillna(False, "known_series")
    )


def min_max_scale_sql(name: str) -> str:
    """Return SQL that min-max scales a column. Its ``_min`` and ``_max`` columns must be present."""
    return f"({name} - {name}_min) / {_range_width_sql(name)}"


def scale(
    rows: DataFrame, ranges: DataFrame, columns: Sequence[str] = features.SCALED_COLUMNS
) -> DataFrame:
    """Min-max scale each column to [0, 1], without clipping values outside the fitted range.

    Also adds ``known_series``. It is false for rows with no fitted ranges, whose scaled columns are null.
    """
    select_exprs = (
        f"{min_max_scale_sql(name)} AS {name}" if name in columns else f"`{name}`"
        for name in rows.columns
    )
    return with_ranges(rows, ranges, columns).selectExpr(*select_exprs, "known_series")


def find_pairs_without_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the shop-product pairs that have no fitted ranges, with their ``row_count``."""
    pairs = rows.groupBy(*keys.SHOP_PRODUCT_KEY).agg(count("*").alias("row_count"))
    return pairs.join(ranges, list(keys.SHOP_PRODUCT_KEY), "left_anti")


def unscale(
    rows: DataFrame, ranges: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Invert ``scale``. ``columns`` maps each scaled column to the feature whose range was used to scale it."""
    unscaled = {
        column: expr(f"{column} * {_range_width_sql(feature)} + {feature}_min")
        for column, feature in columns.items()
    }
    return (
        with_ranges(rows, ranges, sorted(set(columns.values())))
        .withColumns(unscaled)
        .select(*rows.columns)
    )


def normalize(prepared: DataFrame, ranges: DataFrame) -> DataFrame:
    """Scale the features of prepared rows, encode dates cyclically, and drop the superseded columns."""
    pruned = prepared.drop(*features.DROPPED_AFTER_SCALING)
    return with_encoded_dates(
        scale(
            pruned,
            ranges,
            [name for name in pruned.columns if name in features.SCALED_COLUMNS],
        )
    )


def with_encoded_dates(prepared: DataFrame) -> DataFrame:
    """Add date features and standardize the "no promotion" value: the steps of ``normalize`` that need no ranges."""
    cleaned = (
        {"action_type": normalize_promotion_type()}
        if "action_type" in prepared.columns
        else {}
    )
    return prepared.withColumns(cleaned | date_features())


def _has_drifted_sql(
    old_bounds: tuple[str, str],
    new_bounds: tuple[str, str],
    threshold: float = DRIFT_THRESHOLD,
) -> str:
    """Return a SQL predicate that is true when the relative change in either bound exceeds ``threshold``."""
    relative_changes = (
        f"abs({old} - {new}) / (abs({old}) + {EPSILON}D)"
        for old, new in zip(old_bounds, new_bounds)
    )
    return " OR ".join(f"{change} > {threshold}D" for change in relative_changes)


def summarize_range_drift(
    old: DataFrame,
    new: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    columns: Sequence[str] = features.SCALED_COLUMNS,
) -> DataFrame:
    """For each feature, count the drifted shop-product pairs present in both tables and set a ``retrain`` flag."""
    pairs = old.alias("old").join(new.alias("new"), list(keys.SHOP_PRODUCT_KEY))
    count_exprs = []
    for name in columns:
        old_bounds, new_bounds = (
            (f"{side}.{name}_min", f"{side}.{name}_max") for side in ("old", "new")
        )
        count_exprs.append(
            f"count_if({_has_drifted_sql(old_bounds, new_bounds, threshold)}) AS {name}"
        )
    return (
        pairs.selectExpr("count(*) AS pairs_compared", *count_exprs)
        .unpivot("pairs_compared", None, "column_name", "pairs_drifted")
        .selectExpr(
            "column_name",
            "pairs_compared",
            "pairs_drifted",
            "pairs_drifted > 0 AS retrain",
        )
    )


def compare_ranges(
    saved: DataFrame,
    running: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    columns: Sequence[str] = features.SCALED_COLUMNS,
) -> DataFrame:
    """Return both ranges and a ``drifted`` flag for each shop, product and feature that has a running range.

    ``drifted`` is null where there is no saved range.
    """
    saved_bounds = ("saved_min", "saved_max")
    running_bounds = ("running_min", "running_max")
    stack_args = ", ".join(
        f"'{name}', old.{name}_min, old.{name}_max, new.{name}_min, new.{name}_max"
        for name in columns
    )
    stack_sql = f"stack({len(columns)}, {stack_args}) AS (column_name, {', '.join((*saved_bounds, *running_bounds))})"
    pairs = running.alias("new").join(
        saved.alias("old"), list(keys.SHOP_PRODUCT_KEY), "left"
    )
    unpivoted = pairs.selectExpr(*keys.SHOP_PRODUCT_KEY, stack_sql).filter(
        "running_min IS NOT NULL"
    )
    return unpivoted.selectExpr(
        *keys.SHOP_PRODUCT_KEY,
        "column_name",
        *saved_bounds,
        *running_bounds,
        f"{_has_drifted_sql(saved_bounds, running_bounds, threshold)} AS drifted",
    )


def fit_log_shifts(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the offset that shifts each column's minimum to 1, or 0 if the column has no negative values."""
    shift_exprs = (
        f"double(if(min({name}) < 0, 1 - min({name}), 0)) AS {name}" for name in columns
    )
    return rows.selectExpr(*shift_exprs).first().asDict() if columns else {}


def with_shifted_logs(
    rows: DataFrame, columns: Sequence[str], shifts: Mapping[str, float] | None = None
) -> DataFrame:
    """Add ``X_log = log1p(X + shift)`` and ``X_shift`` for each column X. Missing shifts are fitted on ``rows``."""
    provided_shifts = dict(shifts or {})
    shifts = provided_shifts | fit_log_shifts(
        rows, [name for name in columns if name not in provided_shifts]
    )
    new_columns = {}
    for name in columns:
        shift = lit(float(shifts[name]))
        new_columns |= {f"{name}_log": log1p(col(name) + shift), f"{name}_shift": shift}
    return rows.withColumns(new_columns)
