"""Time series window features: lags, moving averages, growth rates, sequences, date gaps and stockout periods.

Window frames are row-based, not date-based. They all share one window spec, which costs one shuffle and one sort.
The input must have at most one row per series and day, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_sub,
    desc,
    expr,
    lag,
    min_by,
    row_number,
    sort_array,
    struct,
)

from shelfcast import features, keys
from shelfcast.functions import exact
from shelfcast.functions.exact import FEATURE_PLACES, QUANTITY_PLACES
from shelfcast.functions.stock import stock_metrics

_SERIES_WINDOW_SQL = f"PARTITION BY {', '.join(keys.SERIES_KEY)} ORDER BY oper_day"


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*keys.SERIES_KEY).orderBy("oper_day")


def lagged(
    column: str, offset: int, places: int | None = None, default: float | None = None
) -> Column:
    """Return the value ``offset`` rows earlier (later if negative), rounded to ``places``, or ``default`` if missing."""
    value_sql = _coalesce_default(
        (
            f"double({column})"
            if places is None
            else exact.round_half_even(column, places)
        ),
        default,
    )
    return expr(
        f"lag({value_sql}, {offset}, {'NULL' if default is None else f'{default}D'}) OVER ({_SERIES_WINDOW_SQL})"
    )


def lag_array(
    column: str, offsets: Sequence[int], places: int = FEATURE_PLACES
) -> Column:
    """Return an array of ``lagged`` values, one per offset."""
    return array(*(lagged(column, offset, places) for offset in offsets))


def trailing_mean(column: str, length: int) -> Column:
    """Return the unrounded mean of the non-null values in up to ``length`` preceding rows."""
    return expr(
        f"{_mean_ticks(column, length, including_today=False)} / 1e{QUANTITY_PLACES}"
    )


def moving_average(
    column: str, length: int, *, including_today: bool, default: float | None = None
) -> Column:
    """Return the rounded mean of the non-null values in up to ``length`` rows, or ``default`` if there are none."""
    mean_sql = _coalesce_default(
        _mean_ticks(column, length, including_today),
        default and default * 10**QUANTITY_PLACES,
    )
    return expr(exact.from_fixed_point(mean_sql, QUANTITY_PLACES))


def growth_rate(column: str, span: int, *, including_today: bool) -> Column:
    """Return the change over ``span`` rows as a percentage of the newer value.

    The newer value comes from the current row if ``including_today`` is set, otherwise from ``span`` rows earlier.
    """
    newer_offset = 0 if including_today else span
    value_sql = exact.to_fixed_point(column, QUANTITY_PLACES)
    lag_exprs = (
        f"lag({value_sql}, {offset}) OVER ({_SERIES_WINDOW_SQL})"
        for offset in (newer_offset, newer_offset + span)
    )
    return expr(exact.growth_percent(*lag_exprs))


def _mean_ticks(column: str, length: int, including_today: bool) -> str:
    frame = (
        f"{length - 1} PRECEDING AND CURRENT ROW"
        if including_today
        else f"{length} PRECEDING AND 1 PRECEDING"
    )
    return f"avg({exact.to_fixed_point(column, QUANTITY_PLACES)}) OVER ({_SERIES_WINDOW_SQL} ROWS BETWEEN {frame})"


def _coalesce_default(value_sql: str, default: float | None) -> str:
    return value_sql if default is None else f"coalesce({value_sql}, {default}D)"


def build_series_features(
    columns: Sequence[str] = tuple(features.LAGS), default: float | None = None
) -> dict[str, Column]:
    """Build the moving averages, lags and growth rates defined in ``features`` for ``columns``, keyed by feature name."""
    feature_exprs = {}
    for column in columns:
        is_known_future = column in features.KNOWN_FUTURE_COLUMNS
        places = FEATURE_PLACES if column in features.RATIO_FEATURES else None
        for length in features.MOVING_AVERAGES.get(column, ()):
            feature_exprs[f"{column}_ma_{length}"] = moving_average(
                column, length, including_today=is_known_future, default=default
            )
        for offset in features.LAGS.get(column, ()):
            feature_exprs[f"{column}_lag_{offset}"] = lagged(
                column, offset, places, default
            )
        for span in features.GROWTH_RATES.get(column, ()):
            feature_exprs[f"{column}_growth_rate_{span}"] = growth_rate(
                column, span, including_today=is_known_future
            )
    return feature_exprs


def get_latest_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series. Spark discards older rows before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy(*keys.SERIES_KEY).orderBy(desc("oper_day"))
    )
    return (
        rows.withColumn("_recency", recency_rank)
        .filter(col("_recency") <= count)
        .drop("_recency")
    )


def collect_recent_history(
    rows: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per series with ``last_day`` and ``recent``, the rows in the feature lookback, newest first."""
    recent = sort_array(collect_list(struct("oper_day", *columns)), asc=False)
    lookback_rows = get_latest_rows(rows, features.HISTORY_ROWS)
    return lookback_rows.groupBy(*keys.SERIES_KEY).agg(
        F.max("oper_day").alias("last_day"), recent.alias("recent"), *aggregates
    )


def aggregate_full_windows(
    rows: DataFrame, length: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return the last row of each full sliding window of ``length`` rows, with its ``first_day`` and aggregates."""
    sliding_window = series_window().rowsBetween(1 - length, 0)
    columns = {
        name: aggregate.over(sliding_window) for name, aggregate in aggregates.items()
    }
    first_day = lag("oper_day", length - 1).over(series_window())
    return rows.withColumns({"first_day": first_day, **columns}).filter(
        col("first_day").isNotNull()
    )


def build_sliding_sequences(
    rows: DataFrame, columns: Sequence[str], length: int = features.HISTORY_ROWS
) -> DataFrame:
    """Collect each of ``columns`` into an array per full window of ``length`` rows, oldest first, preserving nulls."""
    # ``collect_list`` skips nulls, so wrap the values in a struct to preserve them.
    windowed = aggregate_full_windows(
        rows, length, {"_steps": collect_list(struct(*columns))}
    )
    return windowed.withColumns({name: col("_steps")[name] for name in columns}).drop(
        "_steps"
    )


def missing_days(rows: DataFrame) -> DataFrame:
    """Return one row per gap of consecutive missing days between two observed days of a series."""
    with_previous_day = rows.select(
        *keys.SERIES_KEY,
        "oper_day",
        lag("oper_day").over(series_window()).alias("day_before"),
    )
    return with_previous_day.selectExpr(
        *keys.SERIES_KEY,
        "date_add(day_before, 1) AS gap_start",
        "date_sub(oper_day, 1) AS gap_end",
        "datediff(oper_day, day_before) - 1 AS missing_days",
    ).filter("missing_days > 0")


def find_stockout_periods(
    stock: DataFrame, baseline_rows: int = features.HISTORY_ROWS
) -> DataFrame:
    """Return one row per period of consecutive sold-out days, with the mean sales of the preceding rows."""
    sold_out = stock.withColumn(
        "usual_units", trailing_mean("all_sales_count", baseline_rows)
    ).filter(stock_metrics()["sold_out"] == 1)
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the period.
    island_id = date_sub("oper_day", row_number().over(series_window()))
    return (
        sold_out.withColumn("spell", island_id)
        .groupBy(*keys.SERIES_KEY, "spell")
        .agg(
            F.min("oper_day").alias("first_day"),
            F.max("oper_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            expr(exact.total("all_sales_count", QUANTITY_PLACES)).alias("sold_units"),
            min_by("usual_units", "oper_day").alias("usual_units"),
        )
        .drop("spell")
    )
