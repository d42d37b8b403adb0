"""Clean the manually maintained currency, weather and holiday sheets and derive daily features from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    element_at,
    expr,
    lead,
    sort_array,
    when,
)

from shelfcast.functions.calendar import dotted_date, iso_date, working_day_flags

_HOLIDAY_FLAGS = ("holiday", "pre_holiday", "rescheduled_working_day")
_MEASURES = ("usd", "tavg", "prcp")
_MAX_FILL_GAP_DAYS = 31


def _parse_sheet_dates(day_sheets: DataFrame) -> DataFrame:
    sheet_day = when(col("sheet") == "weather", iso_date("date_text")).otherwise(
        dotted_date("date_text")
    )
    return day_sheets.filter(
        col("sheet").isin("currency", "weather", "holidays")
    ).withColumn("sheet_day", sheet_day)


def clean_sheets(day_sheets: DataFrame) -> DataFrame:
    """Deduplicate to one row per sheet and valid date, keeping the row with the highest ``row_no``."""
    return (
        _parse_sheet_dates(day_sheets)
        .filter(col("sheet_day").isNotNull())
        .groupBy("sheet", "sheet_day")
        .agg(
            *(expr(f"double(max_by({name}, row_no)) AS {name}") for name in _MEASURES),
            *(expr(f"max_by({name}, row_no) AS {name}") for name in _HOLIDAY_FLAGS),
            count("*").alias("times_given"),
        )
    )


def find_undated_rows(day_sheets: DataFrame) -> DataFrame:
    """Return the raw sheet rows whose date cannot be parsed."""
    return (
        _parse_sheet_dates(day_sheets)
        .filter(col("sheet_day").isNull())
        .drop("sheet_day")
    )


def find_duplicate_dates(sheets: DataFrame) -> DataFrame:
    """Return duplicate weather and holiday dates. Duplicate currency dates are treated as corrections, not errors."""
    return sheets.filter("sheet <> 'currency' AND times_given > 1").select(
        "sheet", "sheet_day", "times_given"
    )


def _join_by_day(rows: DataFrame, daily_lookup: DataFrame) -> DataFrame:
    """Left join ``daily_lookup`` on date. It has one narrow row per date, so it is always small enough to broadcast."""
    return rows.join(broadcast(daily_lookup), "oper_day", "left")


def _select_sheet(
    sheets: DataFrame, sheet_name: str, *columns: Column | str
) -> DataFrame:
    return sheets.filter(col("sheet") == sheet_name).select(
        col("sheet_day").alias("oper_day"), *columns
    )


def with_holidays(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``holiday``, ``pre_holiday``, ``is_working_day`` and ``weekend``. Unlisted dates are treated as regular days."""
    flagged = _join_by_day(
        rows, _select_sheet(sheets, "holidays", *_HOLIDAY_FLAGS)
    ).fillna(0, _HOLIDAY_FLAGS)
    return flagged.withColumns(working_day_flags()).drop("rescheduled_working_day")


def with_weather(
    rows: DataFrame, sheets: DataFrame, fill_value: float | None = 0.0
) -> DataFrame:
    """Add the day's ``temperature`` and ``prcp``, defaulting to ``fill_value``. Weather is never forward-filled."""
    joined = _join_by_day(
        rows, _select_sheet(sheets, "weather", col("tavg").alias("temperature"), "prcp")
    )
    return (
        joined
        if fill_value is None
        else joined.fillna(fill_value, ("temperature", "prcp"))
    )


def with_quoted_rate(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the ``currency_rate`` quoted on the row's exact date, or null if there is none."""
    return _join_by_day(
        rows, _select_sheet(sheets, "currency", col("usd").alias("currency_rate"))
    )


def with_effective_rate(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``currency_rate``: the latest non-zero quote as of the row's date, backfilled before the first quote.

    Quotes are forward-filled once, by calendar date, so a row's rate does not depend on which dates its series has.
    Gaps longer than a month are not exploded, so a mistyped year adds no rows; their dates are looked up in a small
    array of the quotes that start such gaps. The rate is null only if there is no non-zero quote at all.
    """
    next_quote_day = lead("oper_day").over(
        Window.partitionBy("sheet").orderBy("oper_day")
    )
    is_short_gap = datediff(next_quote_day, "oper_day") <= _MAX_FILL_GAP_DAYS
    quotes = _select_sheet(sheets, "currency", "sheet", "usd").filter("usd <> 0")
    quotes = quotes.withColumn(
        "last_day", when(is_short_gap, date_sub(next_quote_day, 1))
    )
    daily_rates = quotes.selectExpr(
        "explode(sequence(oper_day, coalesce(last_day, oper_day))) AS oper_day",
        "usd AS currency_rate",
    )
    fallback = quotes.selectExpr(
        "min_by(usd, oper_day) AS first",
        "sort_array(collect_list(if(last_day IS NULL, struct(oper_day, usd), NULL))) AS quotes",
    )
    fallback = fallback.selectExpr(
        "struct(quotes.oper_day AS days, array_prepend(quotes.usd, first) AS rates)"
    ).scalar()
    rate_index = array_position(
        sort_array(array_append(fallback["days"], col("oper_day"))), col("oper_day")
    )
    rate = coalesce(
        "currency_rate", element_at(fallback["rates"], rate_index.cast("int"))
    )
    return _join_by_day(rows, daily_rates).withColumn("currency_rate", rate)
