"""Data quality queries that report problems in the raw data and the records the jobs drop as a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfcast import keys
from shelfcast.defaults import SALES_PERIOD
from shelfcast.functions.calendar import year_month
from shelfcast.functions.exact import QUANTITY_PLACES, total
from shelfcast.jobs.ingest import check_stock_values
from shelfcast.jobs.sales import quarantine_malformed_lines, resolve_sales_lines
from shelfcast.operators import quality, sales, series
from shelfcast.operators.prepare import incomplete_rows
from shelfcast.operators.prices import find_unpriced_pairs
from shelfcast.plans import upstream
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse


def unpriced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop-product pairs that are dropped for never having a price, with their total sales."""
    return find_unpriced_pairs(
        RawTables(spark, data_dir).stock("goods_code_1c", "price", "all_sales_count"),
        count("*").alias("row_count"),
        F.min("oper_day").alias("first_day"),
        F.max("oper_day").alias("last_day"),
        expr(total("all_sales_count", QUANTITY_PLACES)).alias("all_sales_count"),
    )


def price_rate_violations(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("price", "currency_rate"),
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the stock rows whose price or exchange rate is null or zero before imputation."""
    violations = check_stock_values(
        RawTables(spark, data_dir), Warehouse.scratch(spark), columns, strict=strict
    )
    return violations.withColumns({name: col(name).cast("double") for name in columns})


def null_column_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report the stock export columns that contain nulls, per month. With ``strict``, raise on any null."""
    stock = RawTables(spark, data_dir).stock()
    if strict:
        quality.require_no_nulls(stock)
    return quality.null_counts(stock)


def extract_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipt line counts and amounts by commit month and outcome: kept, or the step that dropped them."""
    tables = RawTables(spark, data_dir)
    lines = sales.classify_line_outcomes(
        tables["positions"],
        tables["purchases"],
        tables["shops"],
        tables["goods"],
        SALES_PERIOD,
    )
    return lines.groupBy(year_month("date_commit").alias("ym"), "outcome").agg(
        count("*").alias("line_count"),
        expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 2)) AS amount"),
    )


def product_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find POS and catalogue codes that do not map one-to-one. Lags are keyed on the former, scaling on the latter."""
    tables = RawTables(spark, data_dir)
    return quality.code_conflicts(tables["leftovers"], tables["goods"])


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each series. After a gap, a seven-row lag reaches back more than a week."""
    return series.missing_days(RawTables(spark, data_dir).stock(*keys.SERIES_DAY_KEY))


def stock_till_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units sold in the stock export with POS receipts, per month, shop and product."""
    tables = RawTables(spark, data_dir)
    return quality.reconcile_units(
        tables.stock("goods_code_1c", "all_sales_count"), resolve_sales_lines(tables)
    )


def find_malformed_pack_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined receipt lines whose pack code must be corrected before they count as sales."""
    warehouse = Warehouse.scratch(spark)
    quarantine_malformed_lines(RawTables(spark, data_dir), warehouse)
    return warehouse.rejected_lines.read()


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-stock rows excluded from the models because of nulls, with the names of their null columns."""
    return incomplete_rows(
        upstream.build_enriched_rows(RawTables(spark, data_dir))
    ).select(*keys.SERIES_DAY_KEY, "null_columns")


def stock_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with no stock export, per shop and month from the shop's first export to its last."""
    return quality.month_coverage(RawTables(spark, data_dir)["leftovers"])
