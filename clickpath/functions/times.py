"""Helpers for epoch microseconds and shop-local dates, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
)

from clickpath.settings import Shop

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a single date or ``FIRST..LAST``, where either bound may be omitted."""
        first, separator, last = text.partition("..")
        bounds = (first, last if separator else first)
        return cls(*(date.fromisoformat(bound) if bound else None for bound in bounds))

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def widened(self, days: int) -> DateRange:
        """Return the range extended by ``days`` on both sides."""
        padding = timedelta(days)
        return DateRange(
            self.first and self.first - padding, self.last and self.last + padding
        )

    def hold(self, col_name: str) -> Column:
        """Return whether a date column falls within the range."""
        return _between(
            col(col_name), *(day and lit(day) for day in (self.first, self.last))
        )

    def hold_instant(self, col_name: str, shop: Shop) -> Column:
        """Return whether an epoch-microsecond column falls within the range in shop-local time.

        The comparison is on the raw column to allow predicate pushdown.
        """
        start_micros = self.first and day_start(lit(self.first), shop)
        end_micros = self.last and day_start(lit(self.last + timedelta(1)), shop) - 1
        return _between(col(col_name), start_micros, end_micros)


ALL_DATES = DateRange()


def to_date_ranges(days: Iterable[date]) -> list[DateRange]:
    """Merge dates into the fewest ranges that cover exactly those dates."""
    days, one_day = set(days), timedelta(1)
    starts = sorted(day for day in days if day - one_day not in days)
    return list(
        map(DateRange, starts, sorted(day for day in days if day + one_day not in days))
    )


def today() -> date:
    """Return the current UTC date, which is the default run date for jobs."""
    return datetime.now(timezone.utc).date()


def period_index(micros: Column, length: int) -> Column:
    """Return the period index, ``floor(micros / length)``, using exact integer arithmetic."""
    return call_function("div", micros - pmod(micros, lit(length)), lit(length))


def local_date(micros: Column, shop: Shop) -> Column:
    """Convert epoch microseconds to a date in the shop's time zone."""
    return date_from_unix_date(
        period_index(_to_local_micros(micros, shop), DAY).cast("int")
    )


def local_hour(micros: Column, shop: Shop) -> Column:
    """Convert epoch microseconds to the hour of day (0-23) in the shop's time zone."""
    return pmod(period_index(_to_local_micros(micros, shop), HOUR), lit(24)).cast("int")


def day_start(day: Column, shop: Shop) -> Column:
    """Return the start of ``day`` in the shop's time zone, as epoch microseconds."""
    midnight = timestamp_micros(unix_date(day).cast("long") * DAY)
    return unix_micros(to_utc_timestamp(midnight, shop.time_zone))


def _between(value: Column, low: Column | None, high: Column | None) -> Column:
    return (lit(True) if low is None else value >= low) & (
        high is None or value <= high
    )


def _to_local_micros(micros: Column, shop: Shop) -> Column:
    return unix_micros(from_utc_timestamp(timestamp_micros(micros), shop.time_zone))
