"""Build daily sales from point-of-sale (POS) receipts.

Source tables may contain exact duplicate rows. Each table is projected to the required columns and deduplicated
before it is joined to the line items, so duplicates never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from shelfcast import keys
from shelfcast.functions.exact import (
    MONEY_PLACES,
    QUANTITY_PLACES,
    from_fixed_point,
    to_fixed_point,
)
from shelfcast.functions.text import base_code, pack_size
from shelfcast.operators.joins import (
    DATE_BUCKET,
    deduplicate_and_repartition,
    join_aggregate,
)
from shelfcast.periods import Period

LINE_KEY = ("uid_purchase", "position_order")

# The loyalty system has no receipt IDs. It identifies a receipt by shop, register, shift and purchase number.
_PRINTED_RECEIPT_KEY = ("shop_number", "cash_number", "shift_number", "purchase_number")
_TRANSACTION_KEY = ("transaction_id", "shop_number")

# Lines with the same receipt and position are duplicates, so excluding these rows bounds the distinct lines per receipt.
POSITION_OUT_OF_RANGE = "position_order IS NULL OR position_order NOT BETWEEN 0 AND 999"

# Daily counts and prices are reported to this many decimal places.
_OUTPUT_DECIMALS = 2


def _filter_paid_purchases(purchases: DataFrame, period: Period) -> DataFrame:
    paid = purchases.filter(period.holds("oper_day") & (col("amount") != 0))
    return paid.select(
        "uid_purchase", to_date("oper_day").alias("oper_day"), *_PRINTED_RECEIPT_KEY
    )


def get_paid_receipts(
    purchases: DataFrame, shops: DataFrame, period: Period
) -> DataFrame:
    """Return the non-cancelled receipts in the period, with their business date and shop."""
    return (
        _filter_paid_purchases(purchases, period).distinct().join(shops, "shop_number")
    )


def by_receipt(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and repartition by receipt, so a later join on receipt needs no shuffle.

    Each receipt must have only a small number of distinct rows.
    """
    return deduplicate_and_repartition(rows, "uid_purchase")


def get_unpacked_lines(
    positions: DataFrame, period: Period, deduplicate: Callable = DataFrame.distinct
) -> DataFrame:
    """Return the positive-quantity lines committed in the period, with packs converted to single units.

    ``unit_ticks`` stores the units as fixed-point integer thousandths to avoid floating-point error.
    ``deduplicate`` is the function used to remove duplicate rows.
    """
    sale_lines = positions.filter(period.holds("date_commit") & (col("quantity") > 0))
    lines = deduplicate(
        sale_lines.select(
            *LINE_KEY, "goods_code", "quantity", "amount", "discount_value"
        )
    )
    return (
        lines.withColumns({"goods_code": base_code(), "pack_size": pack_size()})
        .filter(col("pack_size").isNotNull())
        .withColumn(
            "unit_ticks",
            expr(f"bigint({to_fixed_point('quantity', QUANTITY_PLACES)}) * pack_size"),
        )
        .withColumn("units", expr(from_fixed_point("unit_ticks", QUANTITY_PLACES)))
        .drop("quantity")
    )


def find_malformed_pack_lines(positions: DataFrame) -> DataFrame:
    """Return the lines whose ``goods_code`` contains a dash but no parseable pack size."""
    return positions.filter(
        col("goods_code").contains("-") & pack_size().isNull()
    ).distinct()


def resolve_lines(lines: DataFrame, receipts: DataFrame, goods: DataFrame) -> DataFrame:
    """Enrich each line with its date, shop and product. Lines with no matching receipt or product are dropped."""
    return lines.join(goods, "goods_code").join(receipts, "uid_purchase")


def _get_loyalty_receipts(transactions: DataFrame, period: Period) -> DataFrame:
    in_period = transactions.filter(period.holds("transaction_time"))
    return in_period.select(
        col("iddisc").alias("transaction_id"), *_PRINTED_RECEIPT_KEY
    )


def get_line_promotions(
    transactions: DataFrame, discounts: DataFrame, period: Period
) -> DataFrame:
    """Return one promotion per discounted line, choosing the maximum ``action_type``."""
    promo_discounts = discounts.filter(col("action_type").isNotNull())
    return (
        promo_discounts.join(
            _get_loyalty_receipts(transactions, period).distinct(),
            list(_TRANSACTION_KEY),
        )
        .groupBy(*_PRINTED_RECEIPT_KEY, "position_order")
        .agg(F.max("action_type").alias("action_type"))
    )


def with_promotions(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``action_type`` to resolved lines; it is null for lines sold at the regular price."""
    return join_aggregate(lines, promotions, (*_PRINTED_RECEIPT_KEY, "position_order"))


def rekey_promotions_by_line(promotions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Rekey the output of ``get_line_promotions`` by the POS line key, ``LINE_KEY``."""
    return join_aggregate(receipts, promotions, _PRINTED_RECEIPT_KEY, "inner").select(
        *LINE_KEY, "action_type"
    )


def get_granted_promotions(
    transactions: DataFrame, discounts: DataFrame, period: Period
) -> DataFrame:
    """Return all promotions for lines with in-range positions. Deduplication and the join share one shuffle per table."""
    promo_discounts = discounts.filter(
        f"action_type IS NOT NULL AND NOT ({POSITION_OUT_OF_RANGE})"
    )
    granted = deduplicate_and_repartition(
        promo_discounts.select(*_TRANSACTION_KEY, "position_order", "action_type"),
        *_TRANSACTION_KEY,
    )
    receipts = deduplicate_and_repartition(
        _get_loyalty_receipts(transactions, period), *_TRANSACTION_KEY
    )
    return granted.join(receipts, list(_TRANSACTION_KEY)).drop("transaction_id")


def get_receipts_with_promotions(
    purchases: DataFrame,
    shops: DataFrame,
    promotions: DataFrame,
    period: Period,
    deduplicate: Callable = by_receipt,
) -> DataFrame:
    """Return paid receipts with a ``promotions`` array, partitioned by receipt by default.

    The array is sorted in descending order, so each position's maximum ``action_type`` comes first.
    """
    paid = _filter_paid_purchases(purchases, period)
    joined = deduplicate(paid.join(promotions, list(_PRINTED_RECEIPT_KEY), "left"))
    entries = collect_list(
        when(col("position_order").isNotNull(), struct("position_order", "action_type"))
    )
    receipts = joined.groupBy(*paid.columns).agg(
        sort_array(entries, asc=False).alias("promotions")
    )
    return receipts.join(shops, "shop_number")


def resolve_lines_with_promotions(
    lines: DataFrame, receipts: DataFrame, goods: DataFrame
) -> DataFrame:
    """Apply the equivalent of ``resolve_lines`` and ``with_promotions`` in one step.

    Expects ``lines`` partitioned with ``by_receipt`` and ``receipts`` from ``get_receipts_with_promotions``.
    """
    action_type = expr(
        "get(promotions, int(array_position(promotions.position_order, position_order)) - 1).action_type"
    )
    enriched = (
        lines.join(receipts, "uid_purchase")
        .withColumn("action_type", action_type)
        .drop("promotions")
    )
    return enriched.join(goods, "goods_code")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate total and promotional units, revenue, discounts and average prices per day, shop and product.

    Counts and prices are rounded half to even from the exact sums. The ``DATE_BUCKET`` column is kept if present.
    """
    group_key = (
        (*keys.SHOP_PRODUCT_DAY_KEY, DATE_BUCKET)
        if DATE_BUCKET in lines.columns
        else keys.SHOP_PRODUCT_DAY_KEY
    )
    units_sql = to_fixed_point("units", QUANTITY_PLACES)
    amount_sql = to_fixed_point("amount", MONEY_PLACES)
    totals = lines.groupBy(*group_key).agg(
        F.max("action_type").alias("action_type"),
        _sum_or_zero(units_sql).alias("units"),
        _sum_or_zero(amount_sql).alias("paid"),
        _sum_or_zero(to_fixed_point("discount_value", MONEY_PLACES)).alias("discount"),
        _sum_or_zero(f"if(action_type IS NULL, 0, {units_sql})").alias(
            "promoted_units"
        ),
        _sum_or_zero(f"if(action_type IS NULL, 0, {amount_sql})").alias(
            "promoted_paid"
        ),
    )
    return totals.selectExpr(
        *group_key,
        f"{_unit_price_sql('paid', 'units')} AS avg_price",
        f"{_unit_count_sql('units')} AS till_count",
        "action_type",
        f"{from_fixed_point('paid', MONEY_PLACES)} AS amount",
        f"{from_fixed_point('discount', MONEY_PLACES)} AS discount_value",
        f"{from_fixed_point('promoted_paid', MONEY_PLACES)} AS action_amount",
        f"{_unit_count_sql('promoted_units')} AS action_count",
        f"{_unit_price_sql('promoted_paid', 'promoted_units')} AS action_avg_price",
    )


def _sum_or_zero(value_sql: str) -> Column:
    return expr(f"coalesce(sum({value_sql}), 0D)")


def _unit_count_sql(scaled_units: str) -> str:
    return from_fixed_point(
        f"{scaled_units} / 1e{QUANTITY_PLACES - _OUTPUT_DECIMALS}", _OUTPUT_DECIMALS
    )


def _unit_price_sql(scaled_amount: str, scaled_units: str) -> str:
    return from_fixed_point(
        f"try_divide({scaled_amount} * 1e{QUANTITY_PLACES}, {scaled_units})",
        MONEY_PLACES,
    )


def classify_line_outcomes(
    positions: DataFrame,
    purchases: DataFrame,
    shops: DataFrame,
    goods: DataFrame,
    period: Period,
) -> DataFrame:
    """Label each distinct line with an ``outcome``: ``kept``, or the first rule that excludes it from sales."""
    receipts = (
        purchases.select(
            "uid_purchase",
            "oper_day",
            "shop_number",
            col("amount").alias("receipt_amount"),
        )
        .distinct()
        .join(shops, "shop_number", "left")
    )
    lines = (
        positions.select(*LINE_KEY, "goods_code", "quantity", "amount", "date_commit")
        .distinct()
        .withColumns({"goods_code": base_code(), "pack_size": pack_size()})
        .join(goods, "goods_code", "left")
        .join(receipts, "uid_purchase", "left")
    )
    from_start = Period(start=period.start)
    until_end = Period(end=period.end)
    outcome = (
        when(col("oper_day").isNull(), "no_receipt")
        .when(
            ~(from_start.holds("date_commit") & from_start.holds("oper_day")),
            "before_start",
        )
        .when(
            ~(until_end.holds("date_commit") & until_end.holds("oper_day")), "after_end"
        )
        .when(zeroifnull("receipt_amount") == 0, "void_receipt")
        .when(col("shop").isNull(), "unknown_shop")
        .when(zeroifnull("quantity") <= 0, "no_quantity")
        .when(col("pack_size").isNull(), "bad_pack")
        .when(col("goods_code_1c").isNull(), "unknown_goods")
        .otherwise("kept")
    )
    return lines.select(*LINE_KEY, "date_commit", "amount", outcome.alias("outcome"))
