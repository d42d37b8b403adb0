"""Fill missing shelf prices and compute relative price levels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    inline,
    last,
    map_from_entries,
    struct,
    try_element_at,
)

from shelfcast import keys
from shelfcast.functions.exact import MONEY_PLACES, to_fixed_point
from shelfcast.functions.stock import null_if_zero
from shelfcast.operators.joins import (
    DATE_BUCKET,
    join_aggregate,
    resolve_date_bucket_sql,
    with_date_bucket,
)
from shelfcast.periods import ALL_TIME, Period

PAIR_BUCKET_KEY = (*keys.SHOP_PRODUCT_KEY, DATE_BUCKET)
"""Partition key for one shop-product pair within one date bucket."""


def repair_prices(stock: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the period's rows with missing prices filled, dropping shop-product pairs that never have a price.

    Each pair's full history is ordered by till code and then day. A missing price is forward-filled, or else
    backfilled from the pair's first known price. ``price_source`` is ``own``, ``forward`` or ``backward``,
    and ``listed_price`` keeps the original price. Exact duplicate rows are removed.
    """
    return repair_prices_by_bucket(stock, period).drop(DATE_BUCKET)


def repair_prices_by_bucket(stock: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the ``repair_prices`` rows with ``DATE_BUCKET``, partitioned by ``PAIR_BUCKET_KEY`` for downstream joins.

    Only the period's rows are shuffled, once, as one set per product and date bucket, which drops duplicates map-side.
    Prices carried over from other days and till codes come from an aggregate with one row per code and bucket. It is
    computed from those sets, because an input split of a large export has too few days per product for partial
    aggregation to be effective.
    """
    stock = with_date_bucket(
        stock.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in keys.SHOP_PRODUCT_KEY)
        )
    )
    value_cols = (
        name for name in stock.columns if name not in (*PAIR_BUCKET_KEY, "goods_code")
    )
    distinct_rows = collect_set(struct("goods_code", *value_cols))
    is_output_row = period.holds() & col("goods_code").isNotNull()
    row_sets = (
        stock.filter(is_output_row)
        .groupBy(*PAIR_BUCKET_KEY)
        .agg(distinct_rows.alias("_days"))
    )
    all_rows = row_sets.select(*PAIR_BUCKET_KEY, inline("_days")).unionByName(
        stock.filter(~is_output_row | is_output_row.isNull())
    )
    day_window = Window.partitionBy(*PAIR_BUCKET_KEY, "goods_code").orderBy("oper_day")
    fill_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = coalesce(
        last(null_if_zero("price"), ignorenulls=True).over(fill_window), "_carried"
    )
    price_source = expr(
        "CASE WHEN price <> 0 THEN 'own' WHEN _earlier IS NOT NULL THEN 'forward' ELSE 'backward' END"
    )
    repaired_cols = {
        "listed_price": col("price"),
        "price_source": price_source,
        "price": coalesce("_earlier", "_first"),
    }
    return (
        row_sets.join(
            _get_carryover_prices(all_rows, period.start), list(PAIR_BUCKET_KEY)
        )
        .select(*PAIR_BUCKET_KEY, inline("_days"), "_carried", "_first")
        .withColumn("_carried", try_element_at("_carried", "goods_code"))
        .withColumn("_earlier", forward_filled)
        .withColumns(repaired_cols)
        .drop("_carried", "_first", "_earlier")
    )


def _get_carryover_prices(stock: DataFrame, start: date | None) -> DataFrame:
    """Return the fill prices for each date bucket of a shop-product pair that has a known price.

    ``_carried`` maps each till code to the last known price preceding its rows in the bucket from ``start``
    onward. ``_first`` is the pair's first known price.
    """
    is_before_start = f"oper_day < DATE'{start}'" if start else "false"
    boundary_prices = stock.groupBy(*PAIR_BUCKET_KEY, "goods_code").agg(
        expr("min_by(price, if(price <> 0, oper_day, NULL)) AS opening"),
        expr("max_by(price, if(price <> 0, oper_day, NULL)) AS closing"),
        expr(
            f"max_by(price, if(price <> 0 AND {is_before_start}, oper_day, NULL)) AS before_start"
        ),
    )
    pair_window = Window.partitionBy(*keys.SHOP_PRODUCT_KEY).orderBy(
        "goods_code", DATE_BUCKET
    )
    preceding_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover = boundary_prices.select(
        *PAIR_BUCKET_KEY,
        "goods_code",
        coalesce(
            "before_start", last("closing", ignorenulls=True).over(preceding_window)
        ).alias("_carried"),
        first("opening", ignorenulls=True).over(full_window).alias("_first"),
    ).filter("_first IS NOT NULL AND goods_code IS NOT NULL")
    price_by_code = map_from_entries(collect_list(struct("goods_code", "_carried")))
    return carryover.groupBy(*PAIR_BUCKET_KEY, "_first").agg(
        price_by_code.alias("_carried")
    )


def find_unpriced_pairs(stock: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the shop-product pairs that ``repair_prices`` drops, with optional ``aggregates`` over their rows."""
    pairs = stock.groupBy(*keys.SHOP_PRODUCT_KEY).agg(
        F.max(null_if_zero("price")).alias("_any_price"), *aggregates
    )
    return pairs.filter(col("_any_price").isNull()).drop("_any_price")


def with_product_price_level(rows: DataFrame, price: str = "price") -> DataFrame:
    """Add ``category_avg_price``, the mean price across the product's till codes per shop, day and subgroup.

    ``price_level`` is the row's price divided by that mean. A missing price counts as 0, and the level is
    null when the mean is 0. Each window partition holds one product's codes for one shop, subgroup and day,
    so even a heavily skewed product or shop is spread across many partitions.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(keys.SHOP_PRODUCT_KEY)}, {resolve_date_bucket_sql(rows)}, oper_day, subgroup)"
    rows_with_totals = rows.selectExpr(
        "*",
        f"sum({_price_ticks(price)}) {window_sql} AS _total",
        f"count(*) {window_sql} AS _peers",
    )
    return _with_price_level(
        rows_with_totals, price, "category_avg_price", "price_level"
    )


def with_subgroup_price_level(rows: DataFrame, offers: DataFrame) -> DataFrame:
    """Like ``with_product_price_level``, but relative to all ``offers`` in the same subgroup, shop and day.

    One subgroup can hold most of a shop's rows, so prices are aggregated first and joined back.
    """
    group_key = ("oper_day", "shop", "subgroup")
    totals = offers.groupBy(*group_key).agg(
        expr(f"sum({_price_ticks('price')}) AS _total"), count("*").alias("_peers")
    )
    rows_with_totals = join_aggregate(rows, totals, group_key, match_nulls=True)
    return _with_price_level(
        rows_with_totals, "price", "subgroup_avg_price", "subgroup_price_level"
    )


def _price_ticks(price: str) -> str:
    return to_fixed_point(f"coalesce({price}, 0)", MONEY_PLACES)


def _with_price_level(
    rows_with_totals: DataFrame, price: str, mean_col: str, level_col: str
) -> DataFrame:
    return rows_with_totals.withColumns(
        {
            mean_col: expr(f"_total / (_peers * 1e{MONEY_PLACES})"),
            level_col: expr(f"try_divide({_price_ticks(price)} * _peers, _total) + 0D"),
        }
    ).drop("_total", "_peers")
