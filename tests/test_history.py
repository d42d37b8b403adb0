"""Tests for lag features, moving averages, sliding sequences and the lowest-price basket."""

from collections import defaultdict
from random import Random

import pytest

from shelfcast import keys
from shelfcast.operators import baskets
from shelfcast.operators import series as along
from shelfcast.plans.history import approx_cheap_basket
from shelfcast.sources.tables import RawTables
from tests.rows import day, make_raw_df, make_stock_series, values


def test_features_exclude_current_day_sales_and_other_series(spark):
    rows = make_stock_series(
        all_sales_count=[2, 4, 0, 5], price=[10, 20, 30, 40]
    ) + make_stock_series(shop=2, all_sales_count=[100])
    features_df = make_raw_df(spark, "leftovers", rows).withColumns(
        along.build_series_features(["all_sales_count", "price"])
    )
    assert values(features_df, "all_sales_count_ma_7") == [None, 2, 3, 2, None]
    assert values(features_df, "all_sales_count_growth_rate_1") == [0, 0, 50, 0, 0]
    assert values(features_df, "price_ma_7") == [10, 15, 20, 25, 10]


def test_price_growth_rate_is_relative_to_current_price(spark):
    features_df = make_raw_df(
        spark, "leftovers", make_stock_series(price=[100] * 7 + [125])
    ).withColumns(along.build_series_features(["price"]))
    assert values(features_df, "price_growth_rate_7") == [0] * 7 + [20]


def test_lag_array_does_not_wrap_around(spark):
    shifted_col = along.lag_array("all_sales_count", [1, -1], places=2).alias("shifted")
    shifted_df = make_raw_df(
        spark, "leftovers", make_stock_series(all_sales_count=[0.125, 0.135, 1])
    ).select("oper_day", shifted_col)
    assert values(shifted_df, "shifted") == [[None, 0.14], [0.12, 1], [0.14, None]]


def test_sliding_sequences_are_full_length_and_preserve_null_positions(spark):
    stock_df = make_raw_df(
        spark,
        "leftovers",
        make_stock_series(stock=[1, None, 3, 4])
        + make_stock_series(shop=2, stock=[1, 2]),
    )
    sequences_df = along.build_sliding_sequences(stock_df, ["stock"], length=3)
    assert values(sequences_df, "first_day", "stock") == [
        (day(0), [1, None, 3]),
        (day(1), [None, 3, 4]),
    ]


def test_date_gap_ends_stockout_period(spark):
    stock_df = make_raw_df(
        spark,
        "leftovers",
        make_stock_series(stock=[20, 0, 0], all_sales_count=[6, 1, None])
        + make_stock_series(5, stock=[0]),
    )
    assert values(
        along.find_stockout_periods(stock_df),
        "first_day",
        "day_count",
        "sold_units",
        "usual_units",
    ) == [
        (day(1), 2, 1, 6),
        (day(5), 1, 1, 3.5),
    ]
    assert values(along.missing_days(stock_df), "gap_start", "gap_end") == [
        (day(3), day(4))
    ]


def test_basket_selects_lowest_price_quartile_rounded_down(spark):
    rows = [
        {"subgroup": f"of {size}", "goods_code": f"{size}.{n}"}
        for size in (3, 4, 7, 8)
        for n in range(size)
    ]
    basket_df = baskets.select_basket_offers(make_raw_df(spark, "leftovers", rows))
    assert values(basket_df, "goods_code", "price_rank") == [
        ("4.0", 1),
        ("7.0", 1),
        ("8.0", 1),
        ("8.1", 2),
    ]


def test_basket_ranks_match_full_sort_across_price_bands_and_ties(spark):
    rng = Random(2)
    prices = [-300, -0.01, 0.01, 1, 1, 1, 1.01, 5, 99.99, 100, 10**9]
    rows = [
        {"price": rng.choice(prices), "shop": rng.randint(1, 11), "goods_code": str(n)}
        for n in range(400)
    ]
    expected = sorted((row["price"], row["shop"], row["goods_code"]) for row in rows)[
        :200
    ]
    basket_df = baskets.select_basket_offers(
        make_raw_df(spark, "leftovers", rows), share=0.5
    )
    assert values(basket_df, "goods_code", by=("price_rank",)) == [
        code for _, _, code in expected
    ]


def test_inflation_is_divided_by_shop_basket_offer_count(spark):
    rows = [
        row
        for code in range(8)
        for row in make_stock_series(goods_code=str(code), price=[100, 110])
    ]
    inflation_df = baskets.with_inflation(
        baskets.compute_shop_baskets(make_raw_df(spark, "leftovers", rows))
    )
    assert values(inflation_df, "price_change") == pytest.approx([0, 10])
    assert values(inflation_df, "day_inflation") == pytest.approx([0, 5])


def test_approx_basket_has_cutoff_near_quartile_and_exact_aggregates(spark, chain_dir):
    prices_by_group = defaultdict(list)
    for row in RawTables(spark, chain_dir).stock().collect():
        if row.price and row.subgroup is not None:
            prices_by_group[row.oper_day, row.subgroup].append(float(row.price))
    actual_rows = approx_cheap_basket(spark, chain_dir).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(
        key for key, prices in prices_by_group.items() if len(prices) >= 4
    )
    for row in actual_rows:
        prices = prices_by_group[row.oper_day, row.subgroup]
        basket_prices = [price for price in prices if price <= row.cutoff_price]
        assert row.cutoff_price in prices and row.group_size == len(prices)
        assert (
            sum(price < row.cutoff_price for price in prices) <= 0.26 * len(prices) + 1
        )
        assert row.basket_rows == len(basket_prices) >= 0.24 * len(prices) - 1
        assert row.basket_price == pytest.approx(
            sum(basket_prices) / len(basket_prices)
        )
