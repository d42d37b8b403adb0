"""Test reports and audits on small synthetic datasets against hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal
from math import log

import pytest
from pytest import approx

from shelfcast import features
from shelfcast.functions.text import normalize_promotion_type
from shelfcast.plans import audits, datasets, demand, history, panel, sales
from shelfcast.sources.tables import create_small_df
from tests.rows import (
    DEFAULT_EXCHANGE_RATE,
    day,
    make_raw_tables,
    make_stock_series,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *args, **tables):
        return query(spark, make_raw_tables(spark, tmp_path, **tables).folder, *args)

    return run_query


def make_pos_tables(*receipts):
    """Build POS table rows from receipts, each a day in January followed by (quantity, amount, promotion) lines."""
    tables = {
        name: []
        for name in (
            "purchases",
            "positions",
            "loy_transactions",
            "loy_discount_position",
        )
    }
    for receipt_number, (day_of_month, *lines) in enumerate(receipts):
        uid_key = {"uid_purchase": str(receipt_number)}
        number_key = {"purchase_number": receipt_number}
        tables["purchases"].append(
            uid_key | number_key | {"oper_day": datetime(2024, 1, day_of_month)}
        )
        tables["loy_transactions"].append(number_key | {"iddisc": receipt_number})
        for position_order, (quantity, amount, promotion) in enumerate(lines):
            line_key = {"position_order": position_order}
            tables["positions"].append(
                uid_key
                | line_key
                | {"quantity": quantity, "amount": amount, "discount_value": 1}
            )
            tables["loy_discount_position"].append(
                line_key | {"transaction_id": receipt_number, "action_type": promotion}
            )
    return tables


def test_normalize_promotion_type_maps_only_null_and_zero_to_empty(spark):
    promotions_df = create_small_df(
        spark, enumerate([None, "", "0", "00", " 0", "A"]), "n int, action_type string"
    )
    assert values(
        promotions_df.select("n", normalize_promotion_type().alias("name")),
        "name",
        by=("n",),
    ) == ["", "", "", "00", " 0", "A"]


def test_promo_summary(run):
    pos_tables = make_pos_tables(
        (1, (1, 10, "A"), (2, 20, "A"), (1, 50, None)),
        (2, (4, None, "A"), (1, 20, "0")),
    )
    columns = (
        "action_type",
        "receipt_count",
        "product_count",
        "units",
        "amount",
        "discount_value",
        "amount_share",
    )
    actual = values(run(sales.promo_summary, **pos_tables), *columns)
    assert actual == [("0", 1, 1, 1, 20, 1, 0.2), ("A", 2, 1, 7, 30, 3, 0.3)]


def test_promo_uplift(run):
    pos_tables = make_pos_tables(
        (1, (5, 40, "A"), (1, 8, None)), (2, (1, 10, None)), (3, (2, 26, None))
    )
    columns = (
        "promo_days",
        "plain_days",
        "promo_units",
        "plain_units",
        "promo_price",
        "plain_price",
        "uplift",
    )
    assert values(run(sales.promo_uplift, **pos_tables), *columns) == [
        (1, 2, 6, 1.5, 8, 12, 4)
    ]


def test_extract_loss_audit_reports_first_failed_rule(run):
    purchases = [
        {},
        {"uid_purchase": "void", "amount": 0, "shop_number": 9},
        {"uid_purchase": "far", "shop_number": 9},
    ]
    lines_by_outcome = {
        "no_receipt": {"uid_purchase": "none", "date_commit": datetime(2023, 1, 1)},
        "before_start": {"uid_purchase": "void", "date_commit": datetime(2023, 12, 31)},
        "void_receipt": {"uid_purchase": "void"},
        "unknown_shop": {"uid_purchase": "far", "quantity": 0},
        "no_quantity": {"quantity": None, "goods_code": "001-x"},
        "bad_pack": {"goods_code": "999-12345"},
        "unknown_goods": {"goods_code": "999-6"},
        "kept": {"goods_code": "001-6"},
    }
    positions = [
        line | {"position_order": n, "amount": n}
        for n, line in enumerate(lines_by_outcome.values())
    ]
    result_df = run(
        audits.extract_loss_audit, purchases=purchases, positions=positions * 2
    )
    assert values(result_df, "amount", "outcome", "line_count") == [
        (n, outcome, 1) for n, outcome in enumerate(lines_by_outcome)
    ]


def test_product_code_conflicts(run):
    stock = make_stock_series(
        goods_code=["1", "2", "3", "3", "2", "4"],
        goods_code_1c=["A", "B", "B", "C", "B", "D"],
    )
    goods = [
        {"goods_code": code, "goods_code_1c": product}
        for code, product in ("1A", "2B", "3C")
    ]
    columns = (
        "goods_code",
        "goods_code_1c",
        "codes_of_product",
        "products_of_code",
        "catalogue_code",
        "last_day",
    )
    assert values(
        run(audits.product_code_conflicts, leftovers=stock, goods=goods), *columns
    ) == [
        ("2", "B", 2, 1, "B", day(4)),
        ("3", "B", 2, 2, "C", day(2)),
        ("3", "C", 1, 2, "C", day(3)),
        ("4", "D", 1, 1, None, day(5)),
    ]


def test_reconciliation_is_exact_beyond_double_precision(run):
    pos_tables = make_pos_tables(
        (1, (2, 1, None)), (2, (1, 1, None)), (9, ("999999999.999", 1, None))
    )
    pos_tables["positions"][2]["goods_code"] = "001-9999"
    stock = make_stock_series(all_sales_count=[2, 4, None]) + make_stock_series(
        31, all_sales_count=[0]
    )
    result_df = run(audits.stock_till_reconciliation, leftovers=stock, **pos_tables)
    assert values(
        result_df,
        "ym",
        "stock_units",
        "till_units",
        "difference",
        "days_differing",
        "found_in",
    ) == [
        (
            "2024-01",
            6,
            Decimal("9998999999993.001"),
            Decimal("-9998999999987.001"),
            2,
            "both",
        ),
        ("2024-02", 0, 0, 0, 0, "stock"),
    ]


def test_null_column_audit(run):
    stock = make_stock_series(price=[None, None, 0], category="") + make_stock_series(
        30, shop=2, price=[None, 1], stock=[1, None]
    )
    result_df = run(audits.null_column_audit, leftovers=stock * 2)
    assert values(
        result_df, "ym", "column_name", "null_count", "row_count", "series_count"
    ) == [
        ("2024-01", "price", 3, 4, 2),
        ("2024-02", "stock", 1, 1, 1),
    ]


def test_naive_forecast_metrics(run):
    result_df = run(
        demand.naive_forecast_metrics,
        leftovers=make_stock_series(all_sales_count=[2, None, 0, 4]),
    )
    max_log_loss = -log(1e-7)
    expected_ma_metrics = approx(
        (2, (4 + 9) / 2, (2 + 3) / 2, 0.5, (max_log_loss + log(2)) / 2)
    )
    metrics = values(
        result_df, "method", "row_count", "mse", "mae", "accuracy", "cross_entropy"
    )
    assert {row[0]: row[1:] for row in metrics} == {
        "lag_1": approx((2, (4 + 16) / 2, (2 + 4) / 2, 0, max_log_loss)),
        "ma_7": expected_ma_metrics,
        "ma_30": expected_ma_metrics,
    }


def test_forecast_error_rollup(run):
    # The second day is out of stock, so it is not scored. The third is forecast as 2, and the fourth as 3.
    stock = make_stock_series(
        all_sales_count=[4, 0, 5, 2],
        stock=[9, 0, 9, 9],
        subgroup=["tea", "tea", "tea", None],
    )
    result_df = run(demand.forecast_error_rollup, leftovers=stock)
    assert values(
        result_df,
        "depth",
        "subgroup",
        "row_count",
        "actual_units",
        "forecast_units",
        "mae",
        "mse",
    ) == [
        *((depth, None, 2, 7, 5, 2, 5) for depth in range(3)),
        (3, None, 1, 2, 3, 1, 1),
        (3, "tea", 1, 5, 2, 3, 9),
    ]


def test_new_item_ramp(run):
    stock = make_stock_series(all_sales_count=[50, 1, 0, None, 2, 0, 0, 3, None])
    launches = [{"is_new": 0}, {"oper_day": day(1)}, {"oper_day": day(2)}]
    result_df = run(demand.new_item_ramp, leftovers=stock, new_items=launches)
    assert values(
        result_df, "week_no", "pair_count", "row_count", "mean_units", "sell_share"
    ) == [
        (0, 1, 7, 1, 3 / 7),
        (1, 1, 1, None, 0),
    ]


def test_signal_correlations(run):
    # The series covers Friday to Sunday. The lagged sales are 0, 1 and 3.
    result_df = run(
        demand.signal_correlations,
        leftovers=make_stock_series(4, all_sales_count=[1, 3, 2], price=[30, 10, 20]),
    )
    correlations = dict(values(result_df, "feature_name", "correlation"))
    assert len(correlations) == 11 and correlations["holiday"] is None
    expected = {
        "price": -1,
        "weekend": (3 / 4) ** 0.5,
        "all_sales_count_lag_1": (3 / 28) ** 0.5,
    }
    assert {name: correlations[name] for name in expected} == approx(expected)


def test_subgroup_price_index(run):
    stock = [
        row
        for code in range(4)
        for row in make_stock_series(
            29, goods_code=str(code), price=[10 + code, 20 + code, 30]
        )
    ]
    exchange_rates = [
        {**DEFAULT_EXCHANGE_RATE, "usd": 5},
        {**DEFAULT_EXCHANGE_RATE, "date_text": "31.1.2024", "usd": 20},
    ]
    result_df = run(
        history.subgroup_price_index, leftovers=stock, day_sheets=exchange_rates
    )
    assert values(
        result_df,
        "ym",
        "day_count",
        "local_price",
        "usd_price",
        "local_index",
        "usd_index",
    ) == [
        ("2024-01", 2, 15, 1.5, 100, 100),
        ("2024-02", 1, 30, 1.5, 200, 100),
    ]


def test_novelty_trend_join(run):
    trend_scores = (
        (0, "green", 10),
        (0, "black", 30),
        (1, "green", 70),
        (1, "black", None),
    )
    result_df = run(
        panel.novelty_trend_join,
        leftovers=make_stock_series(price=[1, 1])
        + make_stock_series(1, goods_code="002", subgroup=[None]),
        new_items=[{"is_new": None}, {"oper_day": day(1)}, {"oper_day": day(1)}],
        keyword_groups=[{}, {}],
        trend_responses=[
            {"trend_date": day(n), "keyword": keyword, "score": score}
            for n, keyword, score in trend_scores
        ],
    )
    assert values(result_df, "is_new", "average_trend", "trend_growth_rate") == [
        (0, 20, 0),
        (1, 70, 0.5),
        (1, 0, 0),
    ]


def test_model_inputs(run):
    # 31 January only widens the scaling ranges. 1 and 2 February are a Thursday and a Friday.
    stock = make_stock_series(
        30, all_sales_count=[8, 0, 2], price=[10, 20, 15], shop=10
    ) + make_stock_series(31, shop=9, all_sales_count=[0])
    rows = (
        run(datasets.model_inputs, leftovers=stock)
        .filter("shop = 10")
        .orderBy("oper_day", "model_name")
        .collect()
    )
    assert [(row.model_name, row.targets) for row in rows] == [
        ("is_sell", [0]),
        ("count", approx([0.25, 0, 0])),
        ("is_sell", [1]),
    ]
    expected_friday_features = dict.fromkeys(features.NUMERIC_INPUTS, 0) | {
        "price": 0.5,
        "category_avg_price": 0.5,
        "is_working_day": 1,
        "price_ma_7": 1,
        "price_ma_30": 1,
        "price_lag_1": 1,
        "currency_rate_lag_1": 1,
        "all_sales_count_ma_7": 0.5,
        "all_sales_count_ma_30": 0.5,
        "day": 5145 / 32872,
        "month_sin": 0.540641,
        "month_cos": 0.841254,
        "day_of_week_sin": -0.866025,
        "day_of_week_cos": -0.5,
        "day_of_month_sin": 0.433884,
        "day_of_month_cos": 0.900969,
    }
    assert rows[1].codes == [1, 0, 0, 0, 0, 0] and rows[1].features == approx(
        list(expected_friday_features.values())
    )


def test_stock_month_coverage(run):
    result_df = run(
        audits.stock_month_coverage,
        leftovers=[{"oper_day": day(n)} for n in (3, 3, 4, 90)],
    )
    assert values(result_df, "ym", "month_end", "exported_days", "missing_days") == [
        ("2024-01", day(30), 2, 29),
        ("2024-02", day(59), 0, 29),
        ("2024-03", day(90), 1, 30),
    ]


def test_price_levels_within_subgroup(run):
    product_prices = (
        ("A", "tea", 30),
        ("A", "tea", None),
        ("B", "tea", 30),
        ("C", None, 8),
        ("D", None, 2),
        ("E", "Tea", 0),
    )
    columns = ("goods_code_1c", "subgroup", "price")
    stock = [
        {"goods_code": str(n), **dict(zip(columns, row))}
        for n, row in enumerate(product_prices)
    ]
    result_df = run(panel.price_levels, leftovers=stock)
    assert values(
        result_df, "price_level", "subgroup_avg_price", "subgroup_price_level"
    ) == [
        (2, 20, 1.5),
        (0, 20, 0),
        (1, 20, 1.5),
        (1, 5, 1.6),
        (1, 5, 0.4),
        (None, 0, None),
    ]


def test_week_ahead_inputs_use_only_data_known_at_forecast_origin(run):
    # The forecast origin, day 18, is a Friday.
    stock = (
        make_stock_series(17, price=[5, 0, 99])
        + make_stock_series(4, shop=2, price=[7])
        + make_stock_series(18, shop=3, price=[None, 1])
    )
    working_saturday = {"oper_day": day(19), "rescheduled_working_day": 1}
    outlook = [{**working_saturday, "issued_day": day(n), "tavg": n} for n in (16, 18)]
    outlook.append({"issued_day": day(19), "oper_day": day(20), "tavg": 5})
    promo_plan = [
        {"oper_day": day(19), "action_type": "0"},
        {"oper_day": day(20)},
        {"oper_day": day(20)},
    ]
    result_df = run(
        panel.week_ahead_inputs,
        [day(18)],
        2,
        leftovers=stock,
        day_outlook=outlook,
        promo_plan=promo_plan,
    )
    assert values(
        result_df,
        "horizon",
        "is_active",
        "price",
        "action_type",
        "temperature",
        "is_working_day",
    ) == [
        (1, True, 5, "", 18, 1),
        (2, True, 5, "DISCOUNT", 0, 0),
        (1, False, 7, "", 18, 1),
        (2, False, 7, "", 0, 0),
    ]
