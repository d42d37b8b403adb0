"""Tests for row-level expressions against exact arithmetic and hand-computed results."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions import calendar, exact, losses, text
from shelfcast.functions.stock import stock_metrics
from shelfcast.periods import Period, month_start
from shelfcast.sources.tables import create_small_df
from tests.rows import make_raw_df, make_stock_series, values


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_small_df(spark, rows, schema)
    return [
        row[0]
        for row in (df.selectExpr if isinstance(expression, str) else df.select)(
            expression
        ).collect()
    ]


def test_rounds_ties_to_even(spark):
    numerators = range(-20_000, 20_000)
    rounded = evaluate_expression(
        spark, "x double", [n / 2000 for n in numerators], exact.round_half_even("x", 3)
    )
    assert rounded == [float(round(Fraction(n, 2000), 3)) for n in numerators]


def test_rounding_never_returns_negative_zero(spark):
    (rounded,) = evaluate_expression(
        spark, "x double", [-0.0001], exact.round_half_even("x", 3)
    )
    assert math.copysign(1, rounded) == 1


QUANTITY_STRATEGY = st.one_of(
    st.integers(-200, 200), st.integers(-(10**9), 10**9)
).map(lambda unscaled: Decimal(unscaled) / 1000)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.tuples(QUANTITY_STRATEGY, QUANTITY_STRATEGY), min_size=50, max_size=200)
)
def test_ratios_and_growth_match_exact_arithmetic(spark, pairs):
    growth_expr = exact.growth_percent(
        exact.to_fixed_point("a", 3), exact.to_fixed_point("b", 3)
    )
    struct_expr = f"struct({exact.round_half_even(exact.safe_divide('b', 'a', 3), 3)}, {growth_expr})"
    expected = [
        (float(round(b / a, 3)), float(round(100 * (a - b) / a, 3))) if a else (None, 0)
        for a, b in (map(Fraction, pair) for pair in pairs)
    ]
    assert [
        tuple(row)
        for row in evaluate_expression(
            spark, "a decimal(12,3), b decimal(12,3)", pairs, struct_expr
        )
    ] == expected


def test_parses_pack_size_from_goods_code(spark):
    valid = {"123": 1, "123-6": 6, "123-0012": 12, "123-0": 0}
    malformed = dict.fromkeys(
        ["123-", "123-1.5", "123-x", "123-12345", "1-2-3", "123-6 ", "123-6\n", "123-٦"]
    )
    cases = valid | malformed
    assert evaluate_expression(
        spark, "goods_code string", cases, text.pack_size()
    ) == list(cases.values())


def test_parses_only_first_five_search_keywords(spark):
    keywords = evaluate_expression(
        spark, "keywords string", [" a ,,b c,a,\td,e", ""], text.parse_search_keywords()
    )
    assert keywords == [["a", "", "b c", "a", "\td"], [""]]


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            calendar.dotted_date,
            ["5.3.2024", "05.03.2024"],
            ["30.2.2024", "5.3.24", "5.3.2024\n", "5.3.0000", None],
        ),
        (
            calendar.iso_date,
            ["2024-03-05"],
            ["2024-02-30", "2024-3-5", " 2024-03-05", "2024-03-05T", ""],
        ),
    ],
)
def test_date_parsers_return_null_for_malformed_or_invalid_dates(
    spark, parse, good, bad
):
    assert evaluate_expression(spark, "t string", good + bad, parse("t")) == [
        date(2024, 3, 5)
    ] * len(good) + [None] * len(bad)


def test_working_day_flags(spark):
    holiday_monday = (date(2024, 1, 1), 1, 0)
    working_saturday = (date(2024, 1, 6), 0, 1)
    sunday = (date(2024, 1, 7), 0, 0)
    tuesday = (date(2024, 1, 9), 0, 0)
    schema = "oper_day date, holiday int, rescheduled_working_day int"
    days_df = create_small_df(
        spark, [holiday_monday, working_saturday, sunday, tuesday], schema
    )
    flagged_df = days_df.withColumns(calendar.working_day_flags())
    assert values(flagged_df, "is_working_day", "weekend") == [
        (0, 0),
        (1, 1),
        (0, 1),
        (1, 0),
    ]


@pytest.mark.parametrize(
    ("name", "twins"),
    [
        ("month_sin", [date(2024, 1, 9), date(2024, 12, 9)]),
        ("day_of_week_sin", [date(2024, 1, 1), date(2024, 1, 7)]),
        ("day_of_month_sin", [date(2024, 2, 1), date(2024, 2, 29)]),
    ],
)
def test_cyclical_encoding_endpoints_collide_unless_true_cycles_is_enabled(
    spark, name, twins
):
    assert (
        len(
            set(
                evaluate_expression(
                    spark, "oper_day date", twins, calendar.date_features()[name]
                )
            )
        )
        == 1
    )
    assert (
        len(
            set(
                evaluate_expression(
                    spark,
                    "oper_day date",
                    twins,
                    calendar.date_features(true_cycles=True)[name],
                )
            )
        )
        == 2
    )


def test_stock_metrics(spark):
    rows = make_stock_series(
        all_sales_count=[0, 17, 9, 6, None],
        stock=[0, 20, 10, 3, None],
        all_returns_count=3,
    )
    metrics_df = make_raw_df(spark, "leftovers", rows).withColumns(stock_metrics())
    assert values(
        metrics_df, "is_sell", "sell_ratio", "sold_out", "returns_rate", "stock"
    ) == [
        (0, 1, 1, 0, 0),
        (1, 0.85, 0, 3 / 17, 20),
        (1, 0.9, 1, 1 / 3, 10),
        (1, 2, 1, 0.5, 6),
        (0, 1, 1, 0, None),
    ]


def test_cross_entropy_is_finite_for_confident_wrong_predictions(spark):
    actual = evaluate_expression(
        spark,
        "y int, p double",
        [(1, 0.5), (1, 0.0), (0, 1.0)],
        losses.cross_entropy("y", "p"),
    )
    assert actual == pytest.approx([math.log(2), -math.log(1e-7), -math.log(1e-7)])


def test_period_operations():
    period = Period.days(date(2024, 2, 15), date(2024, 4, 30))
    assert [period.touches(f"2024-0{month}") for month in (1, 2, 4, 5)] == [
        False,
        True,
        True,
        False,
    ]
    assert [period.covers(f"2024-0{month}") for month in (2, 3, 4)] == [
        False,
        True,
        True,
    ]
    assert period.whole_months() == Period.months("2024-02", "2024-04")
    assert period.spanning(Period(start=date(2024, 6, 1))) == Period(start=period.start)
    assert month_start("2024-01", -1) == date(2023, 12, 1)
    with pytest.raises(ValueError, match="end after it starts"):
        Period(date(2024, 2, 1), date(2024, 1, 1))
