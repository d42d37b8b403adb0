"""Feature queries based on time-series history and low-price baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast import features, keys
from shelfcast.functions.stock import is_sell, null_if_zero
from shelfcast.jobs.panel import append_prepared_month, build_prepared_features
from shelfcast.operators import baskets, series, sheets
from shelfcast.periods import Period, month_start
from shelfcast.plans import upstream
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse

# Of the 65 stored columns, the queries return only those that feature preparation adds, fills or depends on.
_PREPARED_OUTPUT_COLUMNS = (
    *keys.SERIES_DAY_KEY,
    "price",
    "stock",
    "all_sales_count",
    "price_level",
    "currency_rate",
    "till_count",
    "action_type",
    "amount",
    "discount_value",
    "action_amount",
    "action_count",
    "action_avg_price",
    *features.SERIES_FEATURES,
    "day_inflation",
)


def _with_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    stock_df = (
        RawTables(spark, data_dir)
        .stock("all_sales_count", "price")
        .withColumn("price", null_if_zero("price"))
    )
    return stock_df.withColumns(
        series.build_series_features(("all_sales_count", "price"))
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-row and 30-row moving averages of each series' prior sales and non-zero prices."""
    return _with_series_features(spark, data_dir).select(
        *keys.SERIES_DAY_KEY,
        "all_sales_count_ma_7",
        "all_sales_count_ma_30",
        "price_ma_7",
        "price_ma_30",
    )


def lag_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-row and 7-row lags of each series' sales and non-zero prices, with their growth rates."""
    return _with_series_features(spark, data_dir).select(
        *keys.SERIES_DAY_KEY,
        "all_sales_count_lag_1",
        "all_sales_count_lag_7",
        "price_lag_1",
        "price_lag_7",
        "all_sales_count_growth_rate_1",
        "all_sales_count_growth_rate_7",
        "price_growth_rate_7",
    )


def lag_matrix(
    spark: SparkSession,
    data_dir: str,
    column: str = "all_sales_count",
    shifts: Sequence[int] = (1, 2, 7, 14, 30, -1, -7),
    places: int = 2,
) -> DataFrame:
    """Return an array of ``column`` lags within the series for each stock row. Negative shifts are leads."""
    stock_df = RawTables(spark, data_dir).stock(column)
    return stock_df.select(
        *keys.SERIES_DAY_KEY, series.lag_array(column, shifts, places).alias("shifted")
    )


def sliding_sequences(
    spark: SparkSession,
    data_dir: str,
    length: int = features.HISTORY_ROWS,
    of_each_step: Sequence[tuple[str, str]] = (("prices", "price"),),
    before_each_step: Sequence[tuple[str, str]] = (
        ("previous_sales", "all_sales_count"),
    ),
) -> DataFrame:
    """Build sliding windows of ``length`` rows per series, with prices, lagged sales and the last row's label.

    Array columns are specified as (output name, stock column) pairs. Those in ``before_each_step`` are
    lagged by one row to avoid leaking values from the day being predicted.
    """
    array_columns = dict((*of_each_step, *before_each_step))
    steps_df = (
        RawTables(spark, data_dir)
        .stock("all_sales_count", *array_columns.values())
        .select(
            *keys.SERIES_DAY_KEY,
            *(col(column).cast("double").alias(name) for name, column in of_each_step),
            *(
                series.lagged(column, 1).alias(name)
                for name, column in before_each_step
            ),
            is_sell().alias("is_sell"),
        )
    )
    return series.build_sliding_sequences(steps_df, list(array_columns), length).select(
        *keys.SERIES_DAY_KEY, "first_day", *array_columns, "is_sell"
    )


def _materialize_offers(tables: RawTables) -> DataFrame:
    return materialize(upstream.build_offers(tables), "offers")


def cheap_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cheapest quartile of offers per subgroup and day across all shops, with their mean price."""
    return baskets.select_basket_offers(_materialize_offers(RawTables(spark, data_dir)))


def approx_cheap_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers at or below the approximate lower-quartile price per subgroup and day, without ranking."""
    stock_df = (
        RawTables(spark, data_dir).stock("subgroup", "price").filter("price <> 0")
    )
    offers_df = stock_df.withColumn("price", col("price").cast("double"))
    # Approximate percentiles depend on input order, so materialize them to give retried tasks the same cutoffs.
    return baskets.aggregate_baskets_by_cutoff(
        offers_df, materialize(baskets.estimate_price_cutoffs(offers_df), "cutoffs")
    )


def basket_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflation per shop and subgroup from the subgroup's low-price basket."""
    return baskets.with_inflation(
        baskets.compute_shop_baskets(_materialize_offers(RawTables(spark, data_dir)))
    )


def subgroup_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subgroup's monthly basket price and base-100 index, in local currency and in dollars."""
    tables = RawTables(spark, data_dir)
    daily_prices_df = baskets.compute_basket_prices(_materialize_offers(tables))
    return baskets.compute_price_index(
        sheets.with_effective_rate(daily_prices_df, upstream.day_sheets(tables))
    )


def _build_enriched_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.enriched.replace(upstream.build_enriched_rows(RawTables(spark, data_dir)))
    return warehouse


def prepared_features_build(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write and return the prepared panel: in-stock rows with lags, moving averages, growth rates and inflation."""
    warehouse = _build_enriched_warehouse(spark, data_dir)
    build_prepared_features(warehouse, strict=strict)
    return warehouse.prepared.read().select(*_PREPARED_OUTPUT_COLUMNS)


def prepared_month_append(
    spark: SparkSession, data_dir: str, month: str = "2024-12"
) -> DataFrame:
    """Backfill the prepared panel for earlier months, then append ``month`` and return its rows."""
    warehouse = _build_enriched_warehouse(spark, data_dir)
    build_prepared_features(warehouse, Period(end=month_start(month)))
    append_prepared_month(warehouse, month)
    return warehouse.prepared.read(Period.months(month)).select(
        *_PREPARED_OUTPUT_COLUMNS
    )
