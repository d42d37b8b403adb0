"""Queries for the individual stock panel enrichment steps and the end-to-end build."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast import keys
from shelfcast.functions.calendar import calendar_fields, year_month
from shelfcast.functions.stock import is_sell, stock_metrics
from shelfcast.jobs import ingest
from shelfcast.jobs.panel import build_enriched_panel
from shelfcast.jobs.sales import export_daily_sales
from shelfcast.jobs.trends import update_search_interest
from shelfcast.operators import enrich, outlook, prices, sheets
from shelfcast.plans import upstream
from shelfcast.session import run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.ordered import with_storage_row_number
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse


def day_sheets_load(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load the currency, weather and holiday sheets into a cleaned table with one row per sheet and date."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_day_sheets(RawTables(spark, data_dir), warehouse, strict=strict)
    return warehouse.day_sheets.read()


def stock_row_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sold label, sell-through, sold-out flag, return rate and corrected stock for each stock row."""
    stock_df = RawTables(spark, data_dir).stock(
        "stock", "all_sales_count", "all_returns_count"
    )
    metric_cols = stock_metrics()
    return stock_df.withColumns(metric_cols).select(*keys.SERIES_DAY_KEY, *metric_cols)


def price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed price with the product's other POS codes and with its subgroup, per shop and day."""
    stock_df = RawTables(spark, data_dir).stock("goods_code_1c", "subgroup", "price")
    levels_df = prices.with_subgroup_price_level(
        prices.with_product_price_level(stock_df), stock_df
    )
    return levels_df.drop("goods_code_1c", "subgroup", "price")


def price_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock row's price, filled from its product's history where unknown, and where it came from."""
    repaired_df = upstream.build_repaired_prices(RawTables(spark, data_dir))
    return repaired_df.select(
        *keys.SERIES_DAY_KEY,
        "goods_code_1c",
        col("price").cast("double"),
        "price_source",
    )


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar fields and holiday, working-day and weekend flags to each stock row."""
    tables = RawTables(spark, data_dir)
    return sheets.with_holidays(
        tables.stock(*keys.SERIES_DAY_KEY).withColumns(calendar_fields()),
        upstream.day_sheets(tables),
    )


def rate_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the effective exchange rate and daily weather to each stock row."""
    tables = RawTables(spark, data_dir)
    sheets_df = upstream.day_sheets(tables)
    return sheets.with_weather(
        sheets.with_effective_rate(tables.stock(*keys.SERIES_DAY_KEY), sheets_df),
        sheets_df,
    )


def novelty_trend_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the new-item flag and subgroup search interest to each stock row."""
    tables = RawTables(spark, data_dir)
    df = enrich.with_novelty(
        tables.stock("goods_code_1c", "subgroup"), tables["new_items"]
    )
    df = enrich.with_search_interest(df, upstream.subgroup_trends(tables))
    return df.select(
        *keys.SERIES_DAY_KEY, "is_new", "average_trend", "trend_growth_rate"
    )


def panel_sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the product's daily POS sales to each priced stock row."""
    tables = RawTables(spark, data_dir)
    joined_df = enrich.with_till_sales(
        upstream.build_repaired_prices(tables), upstream.daily_sales(tables)
    )
    return joined_df.select(
        *dict.fromkeys((*keys.SERIES_DAY_KEY, *schemas.DAILY_SALES.names))
    )


def enriched_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the enriched panel, using the stock export and the stored sales and search interest."""
    tables = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: export_daily_sales(tables, warehouse),
            lambda: update_search_interest(tables, warehouse),
        ],
    )
    build_enriched_panel(tables, warehouse)
    return warehouse.enriched.read()


def panel_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel sorted by series and return each stock row's row number within its month."""
    warehouse = Warehouse.scratch(spark)
    ingest.export_sorted_stock(RawTables(spark, data_dir), warehouse)
    sorted_df = warehouse.sorted_stock.read().select(
        *keys.SERIES_DAY_KEY, year_month().alias("ym")
    )
    return with_storage_row_number(sorted_df, ["ym"])


def sell_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``is_sell`` label into a new copy of the stock export and return the result."""
    output_path = f"{create_scratch_folder(spark, 'labelled')}/leftovers"
    ingest.backfill_columns(
        spark,
        RawTables(spark, data_dir).path("leftovers"),
        output_path,
        {"is_sell": is_sell()},
    )
    return spark.read.parquet(output_path)


def week_ahead_inputs(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = (date(2024, 12, 24), date(2024, 12, 31)),
    days: int = 7,
    ended_after_days: int = outlook.ENDED_AFTER_DAYS,
) -> DataFrame:
    """Build forecast inputs per series and horizon as of each origin: last price, planned promotion and outlook."""
    tables = RawTables(spark, data_dir)
    source_dfs = tables["leftovers"], tables["promo_plan"], tables["day_outlook"]
    horizon_dfs = (
        outlook.days_ahead(*source_dfs, origin, days, ended_after_days)
        for origin in sorted(set(origins))
    )
    return reduce(DataFrame.unionByName, horizon_dfs).select(
        "origin_day",
        *keys.SERIES_DAY_KEY,
        "horizon",
        "last_day",
        "is_active",
        "goods_code_1c",
        "price",
        "action_type",
        "temperature",
        "prcp",
        "holiday",
        "pre_holiday",
        "weekend",
        "is_working_day",
    )
