"""Demand analysis: baseline forecasts, new product ramp-up and correlations with sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from shelfcast import keys
from shelfcast.functions import losses
from shelfcast.functions.calendar import year_month
from shelfcast.functions.exact import QUANTITY_PLACES, total
from shelfcast.functions.stock import is_sell
from shelfcast.operators.series import series_window, trailing_mean

# Each naive method predicts the mean over this window frame, given as row offsets from the predicted row.
NAIVE_METHODS = {
    "lag_1": (-1, -1),
    "lag_7": (-7, -7),
    "ma_7": (-7, -1),
    "ma_30": (-30, -1),
}

HIERARCHY = ("category", "goods_group", "subgroup")


def evaluate_naive_forecasts(stock: DataFrame) -> DataFrame:
    """Return unit sales errors and sale/no-sale classification metrics per naive method and month."""
    labeled = stock.filter("all_sales_count IS NOT NULL").withColumns(
        {"units": col("all_sales_count").cast("double"), "label": is_sell()}
    )
    forecasts = [
        struct(
            lit(method).alias("method"),
            avg("units").over(series_window().rowsBetween(*frame)).alias("forecast"),
            avg("label").over(series_window().rowsBetween(*frame)).alias("probability"),
        )
        for method, frame in NAIVE_METHODS.items()
    ]
    return (
        labeled.select(
            year_month().alias("ym"),
            "units",
            "label",
            array(*forecasts).alias("forecasts"),
        )
        .select("ym", "units", "label", inline("forecasts"))
        .filter("forecast IS NOT NULL")
        .groupBy("method", "ym")
        .agg(
            count("*").alias("row_count"),
            avg(losses.squared_error("units", "forecast")).alias("mse"),
            avg(losses.absolute_error("units", "forecast")).alias("mae"),
            avg(losses.accuracy("label", "probability")).alias("accuracy"),
            avg(losses.cross_entropy("label", "probability")).alias("cross_entropy"),
        )
    )


def compute_moving_average_forecasts(
    stock: DataFrame, window_size: int = 7
) -> DataFrame:
    """Add the trailing mean as ``forecast``, keeping only scorable rows that have stock or sales."""
    return stock.withColumn(
        "forecast", trailing_mean("all_sales_count", window_size)
    ).filter(
        "forecast IS NOT NULL AND all_sales_count IS NOT NULL AND (stock > 0 OR all_sales_count > 0)"
    )


def roll_up_errors(
    scored: DataFrame,
    actual_col: str = "all_sales_count",
    forecast_col: str = "forecast",
    levels: Sequence[str] = HIERARCHY,
) -> DataFrame:
    """Return forecast totals and errors at every hierarchy ``depth``, from 0 (grand total) to the finest level."""
    # Pre-aggregate at the finest level so that the rollup expands the aggregates instead of the raw rows.
    leaf_totals = scored.groupBy(*levels).agg(
        count("*").alias("row_count"),
        expr(total(actual_col, QUANTITY_PLACES)).alias("actual_units"),
        F.sum(forecast_col).alias("forecast_units"),
        F.sum(losses.absolute_error(actual_col, forecast_col)).alias("absolute_error"),
        F.sum(losses.squared_error(actual_col, forecast_col)).alias("squared_error"),
    )
    metrics = {
        "row_count": F.sum("row_count"),
        "actual_units": expr(total("actual_units", QUANTITY_PLACES)),
        "forecast_units": F.sum("forecast_units"),
        "mae": expr("sum(absolute_error) / sum(row_count)"),
        "mse": expr("sum(squared_error) / sum(row_count)"),
    }
    depth = expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    totals = leaf_totals.rollup(*levels).agg(
        depth, *(metric.alias(name) for name, metric in metrics.items())
    )
    return totals.select("depth", *levels, *metrics)


def compute_new_item_ramp(stock: DataFrame, new_items: DataFrame) -> DataFrame:
    """Return the sales volume and frequency of new products per category and week since launch in a shop."""
    launches = (
        new_items.filter("is_new = 1")
        .groupBy(*keys.SHOP_PRODUCT_KEY)
        .agg(F.min("oper_day").alias("launch"))
    )
    # Pre-aggregate across till codes so a product has about one row per day, however many codes it has.
    product_days = stock.groupBy(*keys.SHOP_PRODUCT_DAY_KEY, "category").agg(
        count("*").alias("rows"),
        F.sum(is_sell()).alias("sold_rows"),
        count("all_sales_count").alias("known_rows"),
        expr(total("all_sales_count", QUANTITY_PLACES)).alias("units"),
    )
    return (
        product_days.join(launches, list(keys.SHOP_PRODUCT_KEY))
        .filter("oper_day >= launch")
        .groupBy("category", expr("int(datediff(oper_day, launch) DIV 7) AS week_no"))
        .agg(
            count_distinct(*keys.SHOP_PRODUCT_KEY).alias("pair_count"),
            F.sum("rows").alias("row_count"),
            expr(
                f"try_divide({total('units', QUANTITY_PLACES)}, sum(known_rows)) AS mean_units"
            ),
            (F.sum("sold_rows") / F.sum("rows")).alias("sell_share"),
        )
    )


def compute_correlations(
    rows: DataFrame, feature_cols: Sequence[str], target_col: str, by: str
) -> DataFrame:
    """Return each feature's Pearson correlation with ``target_col`` per ``by`` group, or null if either is constant."""

    def pearson_sql(feature: str) -> str:
        both_vary = (
            f"min({feature}) < max({feature}) AND min({target_col}) < max({target_col})"
        )
        correlation = f"try_divide(covar_pop({feature}, {target_col}), stddev_pop({feature}) * stddev_pop({target_col}))"
        return f"if({both_vary}, greatest(-1D, least(1D, {correlation})), NULL) AS {feature}"

    return (
        rows.groupBy(by)
        .agg(
            count("*").alias("row_count"),
            *(expr(pearson_sql(feature)) for feature in feature_cols),
        )
        .unpivot([by, "row_count"], list(feature_cols), "feature_name", "correlation")
        .select(by, "feature_name", "row_count", "correlation")
    )
