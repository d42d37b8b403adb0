"""Tests for range fitting, scaling and drift detection."""

import math
from pathlib import Path

import pytest
from shelfcast.operators import scaling
from shelfcast.periods import Period
from shelfcast.plans import upstream
from shelfcast.sources.scratch import materialize
from tests.rows import make_raw_df, make_raw_tables, make_stock_series, values

JANUARY = Period.months("2024-01")
FEBRUARY = Period.months("2024-02")


@pytest.fixture(scope="module")
def two_months(spark, tmp_path_factory):
    """Return prepared rows for two products: one whose price doubles in February and one first seen in February."""
    rows = make_stock_series(29, price=[10, 20, 40]) + make_stock_series(
        31, goods_code="002", goods_code_1c="P2", price=[5]
    )
    tables = make_raw_tables(spark, tmp_path_factory.mktemp("raw"), leftovers=rows)
    return materialize(upstream.build_prepared_rows(tables), "prepared")


@pytest.fixture
def prepared(warehouse, two_months):
    warehouse.prepared.replace(two_months)
    return warehouse


def fit_price_ranges(spark, rows):
    return scaling.fit_ranges(make_raw_df(spark, "leftovers", rows), ["price"])


def test_scaling_is_unclipped_and_invertible(spark):
    ranges_df = fit_price_ranges(
        spark, make_stock_series(price=[10, 20]) + make_stock_series(shop=2, price=[5])
    )
    df = make_raw_df(
        spark,
        "leftovers",
        make_stock_series(price=[15, 30])
        + make_stock_series(shop=2, price=[5])
        + make_stock_series(shop=3, price=[1]),
    )
    scaled_df = scaling.scale(df, ranges_df, ["price"])
    assert values(scaled_df, "price") == pytest.approx([0.5, 2, 0, None])
    assert values(scaled_df, "known_series") == [True, True, True, False]
    assert values(
        scaling.unscale(scaled_df, ranges_df, {"price": "price"}), "price"
    ) == pytest.approx([15, 30, 5, None])


@pytest.mark.parametrize(
    ("new", "drifted"), [([0, 110], 0), ([0, 111], 1), ([-0.1, 100], 1)]
)
def test_drift_is_flagged_when_bound_changes_by_more_than_ten_percent(
    spark, new, drifted
):
    old = fit_price_ranges(spark, make_stock_series(price=[0, 100]))
    new = fit_price_ranges(spark, make_stock_series(price=new) + [{"shop": 2}])
    assert values(
        scaling.summarize_range_drift(old, new, columns=["price"]),
        "pairs_compared",
        "pairs_drifted",
    ) == [(1, drifted)]


def test_log_shift_is_fitted_unless_provided(spark):
    df = make_raw_df(spark, "leftovers", make_stock_series(stock=[-2, 0, None]))
    log_df = scaling.with_shifted_logs(df, ["stock"])
    assert values(log_df, "stock_log") == pytest.approx(
        [math.log(2), math.log(4), None]
    )
    assert values(
        scaling.with_shifted_logs(df, ["stock"], {"stock": 9}), "stock_shift"
    ) == [9, 9, 9]
