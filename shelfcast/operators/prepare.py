"""Build the prepared panel by adding historical features to enriched rows for model training."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, zeroifnull

from shelfcast import features, keys
from shelfcast.operators.baskets import with_inflation
from shelfcast.operators.joins import (
    get_lookup_value,
    join_daily,
    build_partition_lookups,
)
from shelfcast.operators.quality import null_columns, require_no_nulls
from shelfcast.operators.series import (
    series_window,
    get_latest_rows,
    build_series_features,
)
from shelfcast.periods import ALL_TIME, Period

# A null in these enriched columns means "no sales" or "no price level", not "unknown".
_DEFAULTS = {
    "price_level": 0.0,
    "amount": 0.0,
    "discount_value": 0.0,
    "action_amount": 0.0,
    "action_count": 0.0,
    "action_avg_price": 0.0,
    "action_type": "",
}

# Demand is unobserved on out-of-stock days. They count as history for later days but are excluded from the output.
_IN_STOCK = "stock > 0"

_SHOP_SUBGROUP_KEY = ("shop", "subgroup")


def _compute_inflation(baskets: DataFrame, period: Period) -> DataFrame:
    changes = with_inflation(baskets).filter(
        period.holds() & (col("day_inflation") != 0)
    )
    return changes.select("oper_day", *_SHOP_SUBGROUP_KEY, "day_inflation")


def with_day_inflation(
    rows: DataFrame,
    baskets: DataFrame,
    period: Period = ALL_TIME,
    join: Callable = join_daily,
) -> DataFrame:
    """Add ``day_inflation`` for the row's shop and subgroup. It is 0 outside the period or if there is no basket."""
    return join(
        rows, _compute_inflation(baskets, period), _SHOP_SUBGROUP_KEY
    ).withColumn("day_inflation", zeroifnull("day_inflation"))


def prepare_features(
    enriched: DataFrame,
    baskets: DataFrame | None,
    period: Period = ALL_TIME,
    prior_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the period's in-stock rows with lag, average, growth and inflation features and no nulls.

    Args:
        enriched: Enriched rows. Those outside the period are used as history only.
        baskets: Shop baskets for the period and all prior days, or None if ``with_day_inflation`` was already applied.
        period: The date range to return.
        prior_rows: Enriched rows that precede ``enriched``. Only the latest rows of each series are used,
            regardless of age, and only the columns needed for lookback features.
    """
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _get_required_columns(enriched))
    )
    is_output_row = period.holds() & expr(_IN_STOCK) & is_complete
    # Compute everything that needs no history before the window. This avoids shuffling rows at their full
    # width and keeps Spark's generated code for the wide rows small enough for the JVM to compile.
    defaults = {
        name: coalesce(name, lit(default)) for name, default in _DEFAULTS.items()
    }
    rows = enriched.withColumn("_kept", is_output_row).withColumns(defaults)
    if prior_rows is not None:
        history = get_latest_rows(
            prior_rows.select(*keys.SERIES_DAY_KEY, *features.LAGS),
            features.HISTORY_ROWS,
        )
        rows = rows.unionByName(history, allowMissingColumns=True)
    derived_cols = build_series_features(default=0.0)
    if baskets is None:
        return rows.withColumns(derived_cols).filter("_kept").drop("_kept")
    # Union the inflation lookups in as extra rows to reuse the window's shuffle. They sort last, so no feature reads them.
    lookups = build_partition_lookups(
        enriched,
        _compute_inflation(baskets, period),
        _SHOP_SUBGROUP_KEY,
        keys.SERIES_KEY,
    )
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for name, source_col in (
        ("_parcels", "_parcel"),
        ("_addresses", "_parcel._address"),
    ):
        derived_cols[name] = collect_list(source_col).over(full_window)
    return (
        rows.unionByName(
            lookups.withColumn("oper_day", lit(date.max)), allowMissingColumns=True
        )
        .withColumns(derived_cols)
        .filter("_kept")
        .withColumn(
            "day_inflation",
            zeroifnull(get_lookup_value(_SHOP_SUBGROUP_KEY, "day_inflation")),
        )
        .drop("_kept", "_parcel", "_parcels", "_addresses")
    )


def incomplete_rows(enriched: DataFrame) -> DataFrame:
    """Return the in-stock rows that ``prepare_features`` drops, listing the offending columns in ``null_columns``.

    Every derived feature has a default, so this needs no history and no shuffle.
    """
    annotated = enriched.filter(_IN_STOCK).withColumn(
        "null_columns", null_columns(_get_required_columns(enriched))
    )
    return annotated.filter("null_columns <> ''")


def validate_no_nulls(enriched: DataFrame) -> None:
    """Raise ``ValidationError``, naming the columns, if ``prepare_features`` would drop a row because of a null."""
    require_no_nulls(enriched.filter(_IN_STOCK), _get_required_columns(enriched))


def _get_required_columns(enriched: DataFrame) -> list[str]:
    return [name for name in enriched.columns if name not in _DEFAULTS]
