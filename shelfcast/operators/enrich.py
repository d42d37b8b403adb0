"""Build the enriched panel by joining daily signals and sales onto each stock row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, zeroifnull

from shelfcast import keys
from shelfcast.functions.calendar import calendar_fields
from shelfcast.functions.stock import null_if_zero, stock_metrics
from shelfcast.operators.joins import (
    DATE_BUCKET,
    bring_daily,
    join_daily,
    with_date_bucket,
)
from shelfcast.operators.prices import PAIR_BUCKET_KEY, with_product_price_level
from shelfcast.operators.sheets import with_holidays, with_effective_rate, with_weather


def with_day_signals(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the effective exchange rate, the weather, and the holiday and working-day flags."""
    return with_effective_rate(
        with_weather(with_holidays(rows, sheets), sheets), sheets
    )


def with_novelty(rows: DataFrame, new_items: DataFrame) -> DataFrame:
    """Add the ``is_new`` flag, which is shared by all till codes of a product and defaults to 0."""
    new_flags = (
        new_items.filter("is_new <> 0")
        .select(*keys.SHOP_PRODUCT_DAY_KEY, "is_new")
        .distinct()
    )
    return join_daily(rows, new_flags, keys.SHOP_PRODUCT_KEY).fillna(0, "is_new")


def with_search_interest(
    rows: DataFrame, subgroup_trends: DataFrame, join: Callable = join_daily
) -> DataFrame:
    """Add the subgroup's daily ``average_trend`` and ``trend_growth_rate``, defaulting to 0."""
    trend_cols = ("average_trend", "trend_growth_rate")
    nonzero_trends = subgroup_trends.filter(
        "average_trend <> 0 OR trend_growth_rate <> 0"
    )
    trends = nonzero_trends.select("oper_day", "subgroup", *trend_cols)
    return join(rows, trends, ["subgroup"]).fillna(0.0, trend_cols)


def with_till_sales(rows: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Add the product's daily till sales to each of its till codes.

    On days without sales, ``till_count`` is 0, ``avg_price`` falls back to the shelf price, and the other
    sales columns are null.
    """
    return join_daily(rows, daily_sales, keys.SHOP_PRODUCT_KEY).withColumns(
        {
            "till_count": zeroifnull("till_count"),
            "avg_price": coalesce(null_if_zero("avg_price"), "price"),
        }
    )


def enrich_panel(
    repaired: DataFrame,
    *,
    sheets: DataFrame,
    new_items: DataFrame,
    subgroup_trends: DataFrame,
    daily_sales: DataFrame,
    partition_by: Sequence[str] = (),
    further_signals: Sequence[Callable] = (),
) -> DataFrame:
    """Add stock metrics, calendar fields, external signals and till sales to the output of ``repair_prices``.

    Price levels use the listed prices from before the repair. The joins never add or remove rows.
    Input from ``repair_prices_by_bucket`` is not reshuffled by any of the joins.

    Args:
        partition_by: Partition key of a downstream window. Rows are repartitioned by it before the remaining
            columns are added.
        further_signals: Extra transforms like ``with_search_interest`` that take the rows and a ``join`` function.
    """
    joined = (
        with_date_bucket(repaired)
        .transform(with_novelty, new_items)
        .transform(with_till_sales, daily_sales)
        .transform(with_product_price_level, "listed_price")
    )
    partitioned = joined.repartition(*partition_by) if partition_by else joined
    for add_signal in (
        partial(with_search_interest, subgroup_trends=subgroup_trends),
        *further_signals,
    ):
        partitioned = add_signal(
            partitioned,
            join=partial(
                bring_daily, home=partition_by or PAIR_BUCKET_KEY, listed=repaired
            ),
        )
    return (
        partitioned.transform(with_day_signals, sheets)
        .withColumns({**calendar_fields(), **stock_metrics()})
        .drop("listed_price", "price_source", DATE_BUCKET)
    )
