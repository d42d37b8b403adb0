"""Jobs for exporting daily sales from the POS tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from shelfcast.defaults import SALES_PERIOD
from shelfcast.operators import sales
from shelfcast.operators.joins import fits_broadcast
from shelfcast.periods import Period
from shelfcast.session import run_concurrently
from shelfcast.sources.buckets import estimate_bucket_count, materialize_by
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse

SORT_COLUMNS = ("goods_code_1c", "shop", "oper_day")


def resolve_sales_lines(tables: RawTables, period: Period = SALES_PERIOD) -> DataFrame:
    """Return each sales line with its trading day, shop, product and units."""
    lines_df = sales.get_unpacked_lines(tables["positions"], period)
    receipts_df = sales.get_paid_receipts(tables["purchases"], tables["shops"], period)
    return sales.resolve_lines(lines_df, receipts_df, tables["goods"])


def join_line_promotions(
    tables: RawTables, period: Period = SALES_PERIOD, once: Callable = sales.by_receipt
) -> DataFrame:
    """Return the rows of ``resolve_sales_lines``, each joined with its promotion.

    Lines are shuffled once, by receipt, and joined to receipts that already include their promotions. To avoid skew,
    lines at high positions in oversized receipts use a line-level join instead, which Spark can spread over many tasks.
    """
    positions_df = tables["positions"]
    goods_df = tables["goods"]
    is_out_of_range = expr(sales.POSITION_OUT_OF_RANGE)
    loyalty_args = (tables["loy_transactions"], tables["loy_discount_position"], period)
    lines_df = sales.resolve_lines_with_promotions(
        sales.get_unpacked_lines(positions_df.filter(~is_out_of_range), period, once),
        sales.get_receipts_with_promotions(
            tables["purchases"],
            tables["shops"],
            sales.get_granted_promotions(*loyalty_args),
            period,
            once,
        ),
        broadcast(goods_df) if fits_broadcast(goods_df) else goods_df,
    )
    if positions_df.filter(is_out_of_range).isEmpty():
        return lines_df
    overflow_df = sales.with_promotions(
        resolve_sales_lines(tables, period).filter(is_out_of_range),
        sales.get_line_promotions(*loyalty_args),
    )
    return lines_df.union(overflow_df.select(*lines_df.columns))


def join_line_promotions_for_days(tables: RawTables, period: Period) -> DataFrame:
    """Run ``join_line_promotions`` for the given trading days, using bucketed scratch tables to avoid a shuffle."""
    n_buckets = estimate_bucket_count(tables["positions"])

    def bucket_by_receipt(df: DataFrame) -> DataFrame:
        filtered_df = df.filter(period.holds()) if "oper_day" in df.columns else df
        return sales.by_receipt(
            materialize_by(filtered_df, "receipts", ("uid_purchase",), n_buckets)
        )

    return join_line_promotions(tables, once=bucket_by_receipt).filter(period.holds())


def quarantine_malformed_lines(
    tables: RawTables, warehouse: Warehouse, period: Period = SALES_PERIOD
) -> None:
    """Quarantine lines committed in the period that are excluded from sales because of a malformed pack code."""
    warehouse.rejected_lines.replace(
        sales.find_malformed_pack_lines(tables["positions"]), period
    )


def export_daily_sales(
    tables: RawTables,
    warehouse: Warehouse,
    period: Period = SALES_PERIOD,
    *,
    redo_from: date | None = None,
    run_no: int = 1,
) -> None:
    """Write the period's daily sales partitioned by month, and quarantine lines with a malformed pack code.

    Args:
        period: Receipts, lines and loyalty transactions are included only if their own timestamp is in this period.
        redo_from: Overwrite only the trading days from this date onward, leaving earlier ones unchanged.
            Use this to backfill recent months after late-arriving receipts.
        run_no: Added to the output rows to identify the export that wrote them.
    """
    export_period = Period(redo_from or period.start, period.end)
    daily_sales_df = sales.daily_sales(join_line_promotions(tables, period)).withColumn(
        "run_no", lit(run_no)
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.daily_sales.replace(
                daily_sales_df, export_period, order_by=SORT_COLUMNS
            ),
            lambda: quarantine_malformed_lines(tables, warehouse, export_period),
        ],
    )
