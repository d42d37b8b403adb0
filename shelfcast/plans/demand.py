"""Demand analysis queries and forecast baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, series
from shelfcast.plans import upstream
from shelfcast.sources.tables import RawTables

_SIGNALS = (
    "price",
    "temperature",
    "prcp",
    "holiday",
    "pre_holiday",
    "weekend",
    "is_new",
    "average_trend_lag_1",
    "currency_rate_lag_1",
    "all_sales_count_lag_1",
    "all_sales_count_ma_7",
)


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lag and moving-average baseline forecasts per month, using the same metrics as the models."""
    return demand.evaluate_naive_forecasts(
        RawTables(spark, data_dir).stock("all_sales_count")
    )


def forecast_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 7-row moving-average forecast error by category, group and subgroup, with a grand total."""
    stock_df = RawTables(spark, data_dir).stock(
        *demand.HIERARCHY, "stock", "all_sales_count"
    )
    return demand.roll_up_errors(demand.compute_moving_average_forecasts(stock_df))


def sold_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' stockout periods, when sales understate demand, with the preceding baseline sales."""
    return series.find_stockout_periods(
        RawTables(spark, data_dir).stock("stock", "all_sales_count")
    )


def new_item_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new-product sales by category and week since launch in each shop."""
    tables = RawTables(spark, data_dir)
    return demand.compute_new_item_ramp(
        tables.stock("goods_code_1c", "category", "all_sales_count"),
        tables["new_items"],
    )


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate demand with prices, weather, holidays, search trends and recent sales, per category."""
    columns = ("category", "all_sales_count", *_SIGNALS)
    normalized_df = upstream.build_normalized_rows(RawTables(spark, data_dir), columns)
    return demand.compute_correlations(
        normalized_df, _SIGNALS, "all_sales_count", by="category"
    )
