"""Low-price baskets and the inflation metrics derived from them.

A subgroup's daily basket is the cheapest 25% of its offers across all shops, ordered by price, shop and
till code. Subgroups can be heavily skewed, so a subgroup's offers are never sorted in one partition:
they are counted per price and shop, and the counts are ranked within narrow price bands. Prices rarely
change from day to day, so the counts are shuffled as one row per date bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    first,
    lag,
    least,
    percentile_approx,
    posexplode,
    row_number,
    try_divide,
    zeroifnull,
)

from shelfcast.functions.calendar import year_month
from shelfcast.functions.exact import MONEY_PLACES, to_fixed_point
from shelfcast.operators.joins import (
    DATE_BUCKET,
    DATE_BUCKET_DAYS,
    day_in_bucket_sql,
    join_daily,
    join_aggregate,
    with_date_bucket,
)
from shelfcast.operators.ranking import compute_offsets_from_sizes

BASKET_SHARE = 0.25

_BASKET_KEY = ("oper_day", "subgroup")
_PRICE_POINT_KEY = (*_BASKET_KEY, "price", "shop")
_PRICE_TICKS = to_fixed_point("price", MONEY_PLACES)

# Log-scale band that increases monotonically with price, in steps of about 13%.
_PRICE_BAND = "int(signum(price) * floor(8 * log1p(abs(price))))"


def _count_daily_offers(offers: DataFrame, *group_cols: str) -> DataFrame:
    """Return a ``counts`` array of daily offer counts for each group and date bucket."""
    counts = (expr(f"count_if(_day = {day})") for day in range(DATE_BUCKET_DAYS))
    bucketed = with_date_bucket(offers).withColumn("_day", expr(day_in_bucket_sql()))
    return bucketed.groupBy(*group_cols, DATE_BUCKET).agg(
        array(*counts).alias("counts")
    )


def _explode_daily_counts(daily_counts: DataFrame, count_col: str) -> DataFrame:
    """Explode ``_count_daily_offers`` output to one row per day with offers, with the count in ``count_col``."""
    exploded = daily_counts.select(
        "*", posexplode("counts").alias("_day", count_col)
    ).filter(col(count_col) > 0)
    day = expr(f"date_from_unix_date({DATE_BUCKET} * {DATE_BUCKET_DAYS} + _day)")
    return exploded.withColumn("oper_day", day).drop("counts", "_day")


def _select_basket_price_points(offers: DataFrame, share: float) -> DataFrame:
    """Return each basket's (price, shop) pairs with their rank offset ``rows_before`` and selected count ``taken``."""
    band_key = ("subgroup", "band")
    banded = offers.filter(col("subgroup").isNotNull()).withColumn(
        "band", expr(_PRICE_BAND)
    )
    price_points = _explode_daily_counts(
        _count_daily_offers(banded, *band_key, "price", "shop").repartition(
            *band_key, DATE_BUCKET
        ),
        "offered",
    )
    remaining_slots = expr(f"floor(group_size * {share}D) - rows_before")
    basket_bands = compute_offsets_from_sizes(
        _explode_daily_counts(_count_daily_offers(banded, *band_key), "size"),
        _BASKET_KEY,
        "band",
    ).filter(remaining_slots > 0)
    price_window = Window.partitionBy(*band_key, DATE_BUCKET, "oper_day").orderBy(
        "price", "shop"
    )
    cumulative_window = price_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        join_daily(price_points, basket_bands, band_key)
        .withColumn(
            "rows_before",
            col("rows_before")
            + F.sum("offered").over(cumulative_window)
            - col("offered"),
        )
        .filter(remaining_slots > 0)
        .select(
            *_PRICE_POINT_KEY,
            "rows_before",
            "group_size",
            least("offered", remaining_slots).alias("taken"),
        )
    )


def _aggregate_basket_prices(price_points: DataFrame) -> DataFrame:
    mean_sql = f"sum(taken * {_PRICE_TICKS}) / (sum(taken) * 1e{MONEY_PLACES})"
    return price_points.groupBy(*_BASKET_KEY).agg(expr(mean_sql).alias("basket_price"))


def compute_basket_prices(offers: DataFrame, share: float = BASKET_SHARE) -> DataFrame:
    """Return the mean basket price for each day and subgroup that has a basket."""
    return _aggregate_basket_prices(_select_basket_price_points(offers, share))


def select_basket_offers(offers: DataFrame, share: float = BASKET_SHARE) -> DataFrame:
    """Return the offers in each basket, with ``price_rank``, ``group_size`` and the mean ``basket_price``."""
    price_points = _select_basket_price_points(offers, share)
    tiebreak_rank = row_number().over(
        Window.partitionBy(*_PRICE_POINT_KEY).orderBy("goods_code")
    )
    return (
        offers.join(
            join_aggregate(
                price_points, _aggregate_basket_prices(price_points), _BASKET_KEY
            ),
            list(_PRICE_POINT_KEY),
        )
        .withColumn("price_rank", col("rows_before") + tiebreak_rank)
        .filter("price_rank <= rows_before + taken")
        .select(*offers.columns, "price_rank", "group_size", "basket_price")
    )


def compute_shop_baskets(offers: DataFrame, share: float = BASKET_SHARE) -> DataFrame:
    """Return the basket offer count and chain-wide basket price per day, subgroup and contributing shop."""
    per_shop = (
        _select_basket_price_points(offers, share)
        .repartition(*_BASKET_KEY)
        .groupBy(*_BASKET_KEY, "shop")
        .agg(
            F.sum("taken").alias("basket_rows"),
            expr(f"sum(taken * {_PRICE_TICKS}) AS total"),
        )
    )
    basket_window = Window.partitionBy(*_BASKET_KEY)
    price = F.sum("total").over(basket_window) / (
        F.sum("basket_rows").over(basket_window) * 10**MONEY_PLACES
    )
    return per_shop.select(
        "oper_day", "shop", "subgroup", "basket_rows", price.alias("basket_price")
    )


def with_inflation(baskets: DataFrame) -> DataFrame:
    """Add the percent change in basket price since the shop last contributed to the basket.

    ``price_change`` is the total change. ``day_inflation``, the model feature, divides it by the shop's
    number of offers in the basket. Both are 0 when there is no previous price to compare with.
    """
    previous_price = lag("basket_price").over(
        Window.partitionBy("shop", "subgroup").orderBy("oper_day")
    )
    pct_change = zeroifnull((try_divide("basket_price", previous_price) - 1) * 100)
    return baskets.withColumn("price_change", pct_change).withColumn(
        "day_inflation", expr("price_change / basket_rows")
    )


def compute_price_index(daily_prices: DataFrame) -> DataFrame:
    """Return the mean basket price and price index per subgroup and month, in local currency and USD.

    ``daily_prices`` must have ``basket_price`` and ``currency_rate``. Each subgroup's first month is indexed to 100.
    """
    monthly = daily_prices.groupBy("subgroup", year_month().alias("ym")).agg(
        count("*").cast("int").alias("day_count"),
        avg("basket_price").alias("local_price"),
        avg(try_divide("basket_price", "currency_rate")).alias("usd_price"),
    )
    month_window = Window.partitionBy("subgroup").orderBy("ym")
    return monthly.withColumns(
        {
            f"{currency}_index": try_divide(
                f"{currency}_price", first(f"{currency}_price").over(month_window)
            )
            * 100
            for currency in ("local", "usd")
        }
    )


def estimate_price_cutoffs(
    offers: DataFrame, share: float = BASKET_SHARE, accuracy: int = 1000
) -> DataFrame:
    """Estimate the ``share`` price quantile for each day and subgroup large enough for a basket.

    The relative rank error is at most 1 / ``accuracy``.
    """
    return (
        offers.filter(col("subgroup").isNotNull())
        .groupBy(*_BASKET_KEY)
        .agg(
            count("*").alias("group_size"),
            percentile_approx("price", share, accuracy).alias("cutoff_price"),
        )
        .filter(col("group_size") * share >= 1)
    )


def aggregate_baskets_by_cutoff(offers: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return ``cutoffs`` with the exact count and mean price of the offers at or below each cutoff."""
    return (
        offers.join(cutoffs, list(_BASKET_KEY))
        .filter("price <= cutoff_price")
        .groupBy(*cutoffs.columns)
        .agg(
            count("*").alias("basket_rows"),
            expr(
                f"sum({_PRICE_TICKS}) / (count(*) * 1e{MONEY_PLACES}) AS basket_price"
            ),
        )
    )
