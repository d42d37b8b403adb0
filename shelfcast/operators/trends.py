"""Plan search interest requests and build a daily history from the ingested responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    explode,
    expr,
    lag,
    least,
    lit,
    sequence,
)

from shelfcast.features import WORD_SCORE_COLUMNS
from shelfcast.functions.text import parse_search_keywords
from shelfcast.operators.joins import deduplicate_and_repartition
from shelfcast.periods import Period

# The longest date range for which a single request still returns daily granularity.
REQUEST_DAYS = 184

# Scores in each response are normalized to the range 0 to MAX_SCORE.
MAX_SCORE = 100


def get_keyword_strings(keyword_groups: DataFrame) -> DataFrame:
    """Return the subgroups' distinct ``keywords`` strings, each parsed into the ``words`` to query."""
    return (
        keyword_groups.select("keywords")
        .dropna()
        .distinct()
        .withColumn("words", parse_search_keywords())
    )


def plan_pending_requests(
    keyword_groups: DataFrame,
    ingested: DataFrame,
    period: Period,
    request_days: int = REQUEST_DAYS,
) -> DataFrame:
    """Return the requests still needed to cover the period for each keyword string.

    Each string resumes on its last ingested date, because that day's score may be based on partial data.
    """
    first_day, last_day = map(lit, period.bounds())
    watermarks = ingested.groupBy("keywords").agg(
        F.max("trend_date").alias("last_landed")
    )
    start = coalesce("last_landed", first_day)
    return (
        get_keyword_strings(keyword_groups)
        .join(watermarks, "keywords", "left")
        .filter(start <= last_day)
        .withColumn(
            "window_start",
            explode(sequence(start, last_day, expr(f"INTERVAL {request_days} DAYS"))),
        )
        .select(
            "keywords",
            "window_start",
            least(date_add("window_start", request_days - 1), last_day).alias(
                "window_end"
            ),
            "words",
            col("last_landed").isNotNull().alias("resumed"),
        )
    )


def compute_daily_interest(
    keyword_groups: DataFrame,
    responses: DataFrame,
    period: Period,
    *,
    fill_missing: bool = True,
) -> DataFrame:
    """Compute the mean score, its growth rate and per-word scores for each listed keyword string and day.

    Where responses overlap, all values come from the one with the earliest ``window_start``. With
    ``fill_missing``, days not covered by any response are filled with zeros.
    """
    keyword_strings = get_keyword_strings(keyword_groups)
    candidates = _get_response_days(
        keyword_strings, responses.filter(period.holds("trend_date"))
    )
    if fill_missing:
        candidates = candidates.unionByName(
            _build_zero_filled_days(keyword_strings, period)
        )
    metric_columns = ("average_trend", "trend_growth_rate", *WORD_SCORE_COLUMNS)
    return candidates.groupBy("keywords", "trend_date").agg(
        *(expr(f"min_by({name}, window_start) AS {name}") for name in metric_columns)
    )


def _get_response_days(keyword_strings: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate scores per response and day. Each response has its own scale, so growth is computed only within it."""
    group_key = ("keywords", "window_start", "trend_date")
    # A string has at most five words, so its distinct scores are bounded by the date range and all steps can share one shuffle.
    scores = deduplicate_and_repartition(
        responses.select(*group_key, "keyword", "score"), "keywords"
    ).join(keyword_strings, "keywords")
    daily_scores = scores.groupBy(*group_key).agg(
        expr("struct(double(sum(score)) AS total, count(score) AS n) AS today"),
        *(
            expr(
                f"double(max(if(keyword = get(words, {index}), score, NULL))) AS {name}"
            )
            for index, name in enumerate(WORD_SCORE_COLUMNS)
        ),
    )
    response_window = Window.partitionBy("keywords", "window_start").orderBy(
        "trend_date"
    )
    # Subtract the two means over a common denominator, so the result is rounded only once.
    growth_sql = f"try_divide(today.total * before.n - before.total * today.n, {MAX_SCORE}D * today.n * before.n)"
    return daily_scores.withColumn(
        "before", lag("today").over(response_window)
    ).selectExpr(
        *group_key,
        "try_divide(today.total, today.n) AS average_trend",
        f"coalesce({growth_sql}, 0D) AS trend_growth_rate",
        *WORD_SCORE_COLUMNS,
    )


def _build_zero_filled_days(keyword_strings: DataFrame, period: Period) -> DataFrame:
    """Build a zero row per keyword string and day, with a sentinel ``window_start`` so real responses take precedence."""
    first_day, last_day = period.bounds()
    return keyword_strings.selectExpr(
        "keywords",
        f"DATE'{date.max}' AS window_start",
        f"explode(sequence(DATE'{first_day}', DATE'{last_day}')) AS trend_date",
        "0D AS average_trend",
        "0D AS trend_growth_rate",
        *(
            f"if(size(words) > {index}, 0D, NULL) AS {name}"
            for index, name in enumerate(WORD_SCORE_COLUMNS)
        ),
    )


def expand_to_subgroups(subgroups: DataFrame, daily_interest: DataFrame) -> DataFrame:
    """Repeat each row per keyword string and ``trend_date`` for every subgroup that uses the string.

    A string shared by many subgroups skews the join output but not its input, so adaptive query execution
    cannot detect the skew. The join key is therefore salted with the day of the month.
    """
    salted = subgroups.withColumn("_day", expr("explode(sequence(1, 31))"))
    join_key = ["keywords", "_day"]
    return salted.join(
        daily_interest.withColumn("_day", dayofmonth("trend_date")), join_key
    ).drop("_day")


def join_interest_to_subgroups(
    keyword_groups: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each subgroup to its keyword string's history. A subgroup without history gets one null-filled row."""
    subgroups = keyword_groups.select("subgroup", "keywords").distinct()
    with_history = expand_to_subgroups(subgroups, history)
    without_history = subgroups.join(
        history.select("keywords").distinct(), "keywords", "left_anti"
    )
    return with_history.unionByName(
        without_history, allowMissingColumns=True
    ).selectExpr(
        "subgroup",
        "keywords",
        "trend_date AS oper_day",
        "average_trend",
        "trend_growth_rate",
    )
