"""Queries on the point-of-sale (POS) tables: sold line items, daily sales and promotions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast import keys
from shelfcast.defaults import SALES_PERIOD
from shelfcast.jobs.sales import (
    export_daily_sales,
    join_line_promotions,
    quarantine_malformed_lines,
)
from shelfcast.operators import promotions, sales
from shelfcast.periods import Period
from shelfcast.plans import upstream
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse


def sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold receipt lines with their day, shop, product, units and promotion, quarantining malformed packs."""
    tables = RawTables(spark, data_dir)
    quarantine_malformed_lines(tables, Warehouse.scratch(spark))
    monetary_cols = (col(name).cast("double") for name in ("amount", "discount_value"))
    return join_line_promotions(tables).select(
        *sales.LINE_KEY,
        *keys.SERIES_DAY_KEY,
        "goods_code_1c",
        "pack_size",
        "units",
        *monetary_cols,
        "action_type",
    )


def daily_sales_export(
    spark: SparkSession, data_dir: str, period: Period = SALES_PERIOD
) -> DataFrame:
    """Export and read back total and promotional sales per shop, product and day, partitioned by month."""
    warehouse = Warehouse.scratch(spark)
    export_daily_sales(RawTables(spark, data_dir), warehouse, period)
    return warehouse.daily_sales.read().drop("run_no")


def daily_sales_late_rerun(
    spark: SparkSession,
    data_dir: str,
    first_run_on: date = date(2024, 7, 1),
    redo_from: date = date(2024, 6, 1),
) -> DataFrame:
    """Return the stored daily sales after an export on ``first_run_on`` and a rerun that reprocesses recent months.

    ``run_no`` identifies the run that wrote each row. Days before ``redo_from`` keep the values from the first run.
    """
    tables = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    export_daily_sales(
        tables, warehouse, Period(SALES_PERIOD.start, first_run_on), run_no=1
    )
    export_daily_sales(tables, warehouse, redo_from=redo_from, run_no=2)
    return warehouse.daily_sales.read()


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts, products, units, amounts and revenue share by month, shop and promotion type."""
    return promotions.summarize_promotions(
        join_line_promotions(RawTables(spark, data_dir))
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily units and price on promotion days with other selling days, per shop and product."""
    return promotions.compute_uplift(upstream.daily_sales(RawTables(spark, data_dir)))
