"""Calendar fields, working-day flags, date features and date parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    expr,
    month,
    regexp_replace,
    to_date,
    weekday,
    when,
    year,
)

from shelfcast.functions.exact import from_fixed_point

# The linear day feature is scaled from 0 to 1 between these dates.
DAY_SCALE_RANGE = (date(2010, 1, 1), date(2100, 1, 1))

_CYCLE_DECIMAL_PLACES = 6


def year_month(date_col: str = "oper_day") -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return date_format(to_date(date_col), "yyyy-MM")


def calendar_fields(date_col: str = "oper_day") -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day_of_month`` and ``day_of_week`` (Monday is 1, Sunday is 7)."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_week": weekday(date_col) + 1,
    }


def working_day_flags(
    date_col: str = "oper_day",
    holiday_col: str = "holiday",
    rescheduled_col: str = "rescheduled_working_day",
) -> dict[str, Column]:
    """Return the ``weekend`` and ``is_working_day`` flags.

    A working day is a non-holiday that is either a weekday or a weekend day rescheduled as a working day.
    """
    is_weekend = f"weekday({date_col}) >= 5"
    return {
        "is_working_day": expr(
            f"int({holiday_col} = 0 AND (NOT {is_weekend} OR {rescheduled_col} = 1))"
        ),
        "weekend": expr(f"int({is_weekend})"),
    }


def date_features(
    date_col: str = "oper_day", *, true_cycles: bool = False
) -> dict[str, Column]:
    """Return a linear ``day`` feature and cyclical (sine/cosine) encodings of month, weekday and day of month.

    By default the first and last months and weekdays share an encoding, so January equals December and Monday
    equals Sunday, and February always has 28 days. With ``true_cycles`` every value has a distinct encoding.
    """
    days_in_month = f"day(last_day({date_col}))"
    if not true_cycles:
        days_in_month = f"if(month({date_col}) = 2, 28, {days_in_month})"
    cycle_fractions = {
        "month": f"(month({date_col}) - 1) / {12 if true_cycles else 11}",
        "day_of_week": f"weekday({date_col}) / {7 if true_cycles else 6}",
        "day_of_month": f"day({date_col}) / {days_in_month}",
    }
    start_date, end_date = DAY_SCALE_RANGE
    columns = {
        "day": expr(
            f"datediff({date_col}, DATE'{start_date}') / {(end_date - start_date).days}"
        )
    }
    for name, fraction in cycle_fractions.items():
        for trig_func in ("sin", "cos"):
            scaled = f"{trig_func}(2 * pi() * {fraction}) * 1e{_CYCLE_DECIMAL_PLACES}"
            columns[f"{name}_{trig_func}"] = expr(
                from_fixed_point(scaled, _CYCLE_DECIMAL_PLACES)
            )
    return columns


def iso_date(text: str) -> Column:
    """Parse a strict ``yyyy-mm-dd`` string, returning null for any other format or an invalid date."""
    return when(
        col(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        col(text).try_cast("date"),
    )


def dotted_date(text: str) -> Column:
    """Parse a strict ``day.month.year`` string such as ``5.3.2024``, returning null for anything else."""
    pattern = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"
    return when(
        col(text).rlike(pattern),
        regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )
