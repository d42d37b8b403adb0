"""Tests for daily search interest and incremental trend request planning."""

from datetime import date
from pathlib import Path

import pytest

from shelfcast.defaults import DEFAULT_YEAR
from shelfcast.operators.trends import compute_daily_interest, plan_pending_requests
from shelfcast.periods import Period
from tests.rows import day, make_raw_df, values

THREE_DAYS = Period.days(day(0), day(2))


@pytest.fixture
def groups(spark):
    return make_raw_df(
        spark, "keyword_groups", [{}, {}, {"subgroup": "salt", "keywords": None}]
    )


@pytest.fixture
def responses(spark):
    scores = {(0, "green"): 10, (0, "black"): 30, (1, "green"): 40, (1, "black"): 60}
    first_window_rows = [
        {"trend_date": day(n), "keyword": keyword, "score": score}
        for (n, keyword), score in scores.items()
    ]
    overlapping_row = {"window_start": day(1), "trend_date": day(1), "score": 99}
    return make_raw_df(
        spark,
        "trend_responses",
        [overlapping_row, *first_window_rows, first_window_rows[0]],
    )


def test_daily_interest_uses_earliest_window_and_zero_fills_missing_days(
    groups, responses
):
    daily_df = compute_daily_interest(groups, responses, THREE_DAYS)
    assert values(
        daily_df,
        "average_trend",
        "trend_growth_rate",
        "score_0",
        "score_1",
        "score_2",
        by=("trend_date",),
    ) == [
        (20, 0, 10, 30, None),
        (50, 0.3, 40, 60, None),
        (0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("last_landed", "windows"),
    [
        (
            None,
            [
                (date(2024, 1, 1), date(2024, 7, 2)),
                (date(2024, 7, 3), date(2024, 12, 31)),
            ],
        ),
        (date(2024, 12, 31), [(date(2024, 12, 31), date(2024, 12, 31))]),
        (date(2025, 1, 1), []),
    ],
)
def test_requests_resume_from_last_landed_day(spark, groups, last_landed, windows):
    landed_df = make_raw_df(
        spark, "trend_responses", [{"trend_date": last_landed}] if last_landed else []
    )
    assert (
        values(
            plan_pending_requests(groups, landed_df, DEFAULT_YEAR),
            "window_start",
            "window_end",
        )
        == windows
    )
