"""Streaming jobs for daily sales and receipt reconciliation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from shelfcast import keys
from shelfcast.defaults import SALES_PERIOD
from shelfcast.functions.text import base_code
from shelfcast.operators import sales
from shelfcast.operators.joins import prefilter_by_keys, should_prefilter
from shelfcast.periods import Period
from shelfcast.session import run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.buckets import BucketedTable
from shelfcast.sources.tables import RawTables, create_empty_df
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runtime import deduplicate_batch, start_foreach_batch
from shelfcast.streaming.upserts import UpsertTable

_BUCKET_RECEIPTS = 1_000_000
_STATUS_BUCKETS = 32

_SALES_LINES_SCHEMA = schemas.schema(
    schemas.select_fields(
        schemas.POSITIONS, *sales.LINE_KEY, "amount", "discount_value"
    ),
    schemas.select_fields(
        schemas.DAILY_SALES, *keys.SHOP_PRODUCT_DAY_KEY, "action_type"
    ),
    units=schemas.DOUBLE,
)
_RECEIPT_STATUS_SCHEMA = schemas.schema(
    uid_purchase=schemas.STRING,
    oper_day=schemas.DATE,
    shop_number=schemas.BIGINT,
    receipt_amount=schemas.MONEY,
    line_count=schemas.BIGINT,
    line_amount=DecimalType(24, 2),
    status=schemas.STRING,
)


def resolve_batch(
    positions: DataFrame,
    receipts: DataFrame,
    promotions: DataFrame,
    goods: DataFrame,
    period: Period,
) -> DataFrame:
    """Enrich a batch's sales lines with day, shop, product and promotion. ``promotions`` must be keyed by line.

    For a small batch, each static table is prefiltered to the batch's join keys at scan time to reduce the shuffle.
    """
    row_count = positions.count()
    goods_codes = positions.select(base_code().alias("goods_code"))
    if should_prefilter(row_count):
        receipts = prefilter_by_keys(receipts, positions, ["uid_purchase"], row_count)
        promotions = prefilter_by_keys(
            promotions, positions, ["uid_purchase"], row_count
        )
        goods = prefilter_by_keys(goods, goods_codes, ["goods_code"], row_count)
    lines = sales.resolve_lines(
        sales.get_unpacked_lines(positions, period), receipts, goods
    )
    return lines.join(promotions, list(sales.LINE_KEY), "left")


def start_daily_sales_stream(
    positions: DataFrame,
    tables: RawTables,
    warehouse: Warehouse,
    period: Period = SALES_PERIOD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the warehouse's daily sales from a stream of receipt lines, in place of the batch export.

    Receipts and promotions are read once at startup and bucketed by receipt ID, so a batch reads only the buckets
    it needs. Sales lines are upserted by key, so duplicates have no effect. Each batch re-aggregates only the affected
    days, shops and products from all their lines, and rewrites only those days.
    """
    spark = warehouse.spark
    path = warehouse.stream_path("daily_sales")
    receipts = sales.get_paid_receipts(tables["purchases"], tables["shops"], period)
    promotions = sales.get_line_promotions(
        tables["loy_transactions"], tables["loy_discount_position"], period
    )
    bucket_options = {
        "row_count": tables["purchases"].count(),
        "bucket_rows": _BUCKET_RECEIPTS,
    }
    lookup_dfs = (
        receipts.select("uid_purchase", "oper_day", "shop"),
        sales.rekey_promotions_by_line(promotions, receipts),
    )
    write_tasks = (
        partial(BucketedTable.scratch, df, ("uid_purchase",), **bucket_options)
        for df in lookup_dfs
    )
    lookup_tables = run_concurrently(spark, write_tasks)
    lines_table = UpsertTable(
        spark,
        f"{path}/lines",
        _SALES_LINES_SCHEMA,
        sales.LINE_KEY,
        day_column="oper_day",
    )
    metrics_table = UpsertTable(
        spark,
        f"{path}/figures",
        schemas.DAILY_SALES,
        keys.SHOP_PRODUCT_DAY_KEY,
        day_column="oper_day",
    )
    if not warehouse.daily_sales.exists():
        warehouse.daily_sales.write_months(
            create_empty_df(spark, warehouse.daily_sales.schema)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_lookups = run_concurrently(
            spark, (partial(table.buckets_of, batch_df) for table in lookup_tables)
        )
        upserted_lines = lines_table.upsert(
            resolve_batch(batch_df, *pruned_lookups, tables["goods"], period), batch_id
        )
        updated_metrics = metrics_table.upsert(
            sales.daily_sales(
                lines_table.sharing(upserted_lines, keys.SHOP_PRODUCT_DAY_KEY)
            ),
            batch_id,
        )
        if affected_days := updated_metrics.agg(collect_set("oper_day")).first()[0]:
            warehouse.daily_sales.write_days(
                metrics_table.read().withColumn("run_no", lit(batch_id + 1)),
                affected_days,
            )

    return start_foreach_batch(positions, process_batch, path, trigger_interval)


def receipt_status(warehouse: Warehouse) -> UpsertTable:
    """Return the table maintained by ``start_receipt_reconciliation_stream``.

    It has one row per receipt ID seen in either the header stream or the line stream.
    """
    path = warehouse.stream_path("receipt_status")
    return UpsertTable(
        warehouse.spark,
        path,
        _RECEIPT_STATUS_SCHEMA,
        ("uid_purchase",),
        n_buckets=_STATUS_BUCKETS,
    )


def start_receipt_reconciliation_stream(
    purchases: DataFrame,
    positions: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks whether each receipt's lines have arrived and add up to its total.

    Headers and lines may arrive in any order, with any delay. They are aggregated into running totals instead of
    being joined, so each receipt is one row regardless of its line count, and unmatched ones are visible immediately.
    """
    headers = purchases.selectExpr(
        "uid_purchase", "oper_day AS sent", "shop_number", "amount AS receipt_amount"
    )
    lines = positions.selectExpr(*sales.LINE_KEY, "date_commit AS sent", "amount")
    events = headers.unionByName(lines, allowMissingColumns=True)
    status_table = receipt_status(warehouse)
    seen_table = UpsertTable(
        warehouse.spark,
        f"{status_table.path}/seen",
        events.schema,
        sales.LINE_KEY,
        day_column="sent",
    )
    status = (
        when(col("oper_day").isNull(), "no_receipt")
        .when(col("line_count") == 0, "no_lines")
        .when(zeroifnull("receipt_amount") == 0, "void")
        .when(col("receipt_amount") == col("line_amount"), "balanced")
        .otherwise("unbalanced")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = deduplicate_batch(batch_df, seen_table, batch_id).selectExpr(
            "uid_purchase",
            "if(position_order IS NULL, date(sent), NULL) AS oper_day",
            "shop_number",
            "receipt_amount",
            "int(position_order IS NOT NULL) AS line_count",
            "coalesce(amount, 0) AS line_amount",
        )
        previous_totals = status_table.sharing(
            new_rows, status_table.key, before_batch=batch_id
        ).drop("status")
        totals = (
            new_rows.unionByName(previous_totals)
            .groupBy("uid_purchase")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("oper_day", "shop_number", "receipt_amount")
                ),
                *(F.sum(name).alias(name) for name in ("line_count", "line_amount")),
            )
        )
        status_table.upsert(totals.withColumn("status", status), batch_id)

    return start_foreach_batch(
        events, process_batch, status_table.path, trigger_interval
    )
