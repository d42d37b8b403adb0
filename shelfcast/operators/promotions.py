"""Promotion revenue and sales uplift metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, expr, try_divide, when

from shelfcast import keys
from shelfcast.functions.calendar import year_month
from shelfcast.functions.exact import (
    MONEY_PLACES,
    QUANTITY_PLACES,
    to_fixed_point,
    total,
)


def summarize_promotions(sales_lines: DataFrame) -> DataFrame:
    """Aggregate sales lines by month, shop and promotion type, with each type's share of the shop's total revenue.

    The share is computed after aggregation, when each shop has only one row per month and type.
    """
    is_promoted = col("action_type").isNotNull()
    # Non-promoted lines are only needed for the shop total, so exclude their IDs from the distinct counts.
    per_type = sales_lines.groupBy(year_month().alias("ym"), "shop", "action_type").agg(
        count_distinct(when(is_promoted, col("uid_purchase"))).alias("receipt_count"),
        count_distinct(when(is_promoted, col("goods_code_1c"))).alias("product_count"),
        expr(total("units", QUANTITY_PLACES)).alias("units"),
        expr(total("amount", MONEY_PLACES)).alias("amount"),
        expr(total("discount_value", MONEY_PLACES)).alias("discount_value"),
    )
    shop_revenue = expr(f"sum({to_fixed_point('amount', MONEY_PLACES)})").over(
        Window.partitionBy("ym", "shop")
    )
    share = try_divide(expr(to_fixed_point("amount", MONEY_PLACES)), shop_revenue)
    return per_type.withColumn("amount_share", share).filter(is_promoted)


def compute_uplift(daily_sales: DataFrame) -> DataFrame:
    """Compare promotion days with regular selling days for each shop-product pair that has both."""
    agg_exprs = []
    for day_type, condition in (
        ("promo", "action_count > 0"),
        ("plain", "action_count <= 0"),
    ):
        units_sql = total(f"if({condition}, till_count, 0)", QUANTITY_PLACES)
        agg_exprs += [
            f"count_if({condition}) AS {day_type}_days",
            f"try_divide({units_sql}, count_if({condition})) AS {day_type}_units",
            f"try_divide({total(f'if({condition}, amount, 0)', MONEY_PLACES)}, {units_sql}) AS {day_type}_price",
        ]
    return (
        daily_sales.groupBy(*keys.SHOP_PRODUCT_KEY)
        .agg(*map(expr, agg_exprs))
        .filter("promo_days > 0 AND plain_days > 0")
        .selectExpr(
            *keys.SHOP_PRODUCT_KEY,
            *(
                f"{day_type}_{metric}"
                for metric in ("days", "units", "price")
                for day_type in ("promo", "plain")
            ),
            "try_divide(promo_units, plain_units) AS uplift",
        )
    )
