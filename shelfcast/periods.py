"""Date ranges and helpers for the ``YYYY-MM`` keys used to partition data by month."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

ONE_DAY = timedelta(days=1)


def month_name(day: date) -> str:
    """Format ``day`` as a ``YYYY-MM`` month key."""
    return day.isoformat()[:7]


def month_start(month: str, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_number = map(int, month.split("-"))
    year_offset, month_index = divmod(month_number - 1 + offset, 12)
    return date(year + year_offset, month_index + 1, 1)


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``. A bound of ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def days(cls, first: date, last: date) -> Period:
        """Create a period from ``first`` to ``last``, inclusive."""
        return cls(first, last + ONE_DAY)

    @classmethod
    def months(cls, first: str, last: str | None = None) -> Period:
        """Create a period of whole months from ``first`` to ``last`` (default: ``first``), inclusive."""
        return cls(month_start(first), month_start(last or first, 1))

    def bounds(self) -> tuple[date, date]:
        """Return the first and last day, inclusive. Raise ``ValueError`` if the period is unbounded."""
        if not (self.start and self.end):
            raise ValueError(f"a period with a start and an end is needed, got {self}")
        return self.start, self.end - ONE_DAY

    def whole_months(self) -> Period:
        """Return the period expanded to month boundaries."""
        start = self.start and self.start.replace(day=1)
        return Period(
            start, self.end and month_start(month_name(self.end - ONE_DAY), 1)
        )

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that contains both this period and ``other``."""
        start = self.start and other.start and min(self.start, other.start)
        return Period(start, self.end and other.end and max(self.end, other.end))

    def holds(self, column: str = "oper_day") -> Column:
        """Build a predicate that checks whether a date or timestamp column is within the period."""
        conditions = ["true"]
        if self.start:
            conditions.append(f"`{column}` >= DATE'{self.start}'")
        if self.end:
            conditions.append(f"`{column}` < DATE'{self.end}'")
        return expr(" AND ".join(conditions))

    def __contains__(self, day: date) -> bool:
        return (not self.start or self.start <= day) and (
            not self.end or day < self.end
        )

    def touches(self, month: str) -> bool:
        """Return whether the period overlaps the month."""
        starts_before_month_end = not self.start or self.start < month_start(month, 1)
        return starts_before_month_end and (
            not self.end or month_start(month) < self.end
        )

    def covers(self, month: str) -> bool:
        """Return whether the period contains the entire month."""
        return month_start(month) in self and month_start(month, 1) - ONE_DAY in self


ALL_TIME = Period()


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Build a predicate matching a date or timestamp column to ``days``, using ranges to allow Parquet pushdown."""
    days = set(days)
    range_starts = sorted(day for day in days if day - ONE_DAY not in days)
    range_ends = sorted(days - {day - ONE_DAY for day in days})
    ranges = (
        f"`{column}` >= DATE'{first}' AND `{column}` < DATE'{last}' + 1"
        for first, last in zip(range_starts, range_ends)
    )
    return expr(" OR ".join(["false", *ranges]))
