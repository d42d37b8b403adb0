"""Tests for per-series exponential smoothing, using series short enough to verify by hand."""

import pytest

from shelfcast.models.smoothing import fit_smoothing
from tests.rows import day, make_raw_df, make_stock_series, values

SELECTED_MODEL_COLUMNS = (
    "last_day",
    "method",
    "alpha",
    "beta",
    "fit_mse",
    "test_mse",
    "next_units",
)


def fit_selected_models(spark, rows, first_test_day, weights=(0.5, 0.25)):
    return values(
        fit_smoothing(
            make_raw_df(spark, "leftovers", rows), day(first_test_day), weights
        ),
        *SELECTED_MODEL_COLUMNS
    )


def test_rising_series_selects_higher_alpha_and_ignores_duplicates_and_nulls(spark):
    # With alpha = 0.5 the level is 2, 4, 6, 3. The last non-null row is a return and counts as zero sales.
    rows = make_stock_series(all_sales_count=[2, None, 6, 8, -3, None])
    assert fit_selected_models(spark, rows + rows[:3], 4) == [
        (day(4), "level", 0.5, None, 16, 36, 3)
    ]


def test_selects_two_part_model_when_sale_probability_and_size_change_at_different_rates(
    spark,
):
    # After 0, 8 both the two-part and level models predict 0.25 * 8; after the next sale, 0.4375 * 5 versus 2.
    ((_, *actual),) = fit_selected_models(
        spark, make_stock_series(all_sales_count=[0, 8, 2, 2.188]), 9
    )
    assert actual == [
        "two_part",
        0.25,
        0.5,
        pytest.approx((64 + 0.0005**2) / 3),
        None,
        pytest.approx(0.578125 * 3.594),
    ]


def test_defaults_to_simplest_candidate_when_data_is_insufficient(spark):
    rows = [
        *make_stock_series(all_sales_count=[7]),
        *make_stock_series(shop=2, all_sales_count=[0, 0, 0]),
        *make_stock_series(5, shop=3, all_sales_count=[4, 8]),
        *make_stock_series(shop=4, all_sales_count=[None]),
    ]
    assert fit_selected_models(spark, rows, 5) == [
        (day(0), "level", 0.25, None, None, None, 7),
        (day(2), "level", 0.25, None, 0, None, 0),
        (day(6), "level", 0.25, None, None, 16, 5),
    ]
    assert fit_selected_models(spark, [], 5) == []


@pytest.mark.parametrize("weights", [(), (0, 0.5), (1.5,)])
def test_rejects_empty_or_out_of_range_weights(spark, weights):
    with pytest.raises(ValueError, match="weights above 0"):
        fit_selected_models(spark, [], 5, weights)
