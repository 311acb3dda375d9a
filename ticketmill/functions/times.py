"""Arithmetic on timezone-naive timestamps.

The tracker stores timestamps without a time zone, so every day has 24 hours. ``timestampdiff``,
``date_trunc`` and ``datetime`` literals use the session time zone and shift timestamps that fall
in a daylight-saving gap; these functions are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_diff,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_date,
    month,
    pmod,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000

REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return call_function("div", end - start, expr("INTERVAL '1' SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def month_number(timestamp: Column) -> Column:
    """Return the number of calendar months since year 0, so consecutive months differ by one."""
    day = timestamp.cast("date")
    return year(day) * 12 + month(day) - 1


def month_number_from_date(day: date) -> int:
    """Return the :func:`month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return make_date(floor(month_index / 12), pmod(month_index, lit(12)) + 1, lit(1))


@dataclass(frozen=True)
class WorkingHours:
    """Business hours from ``opens`` to ``closes``, on ``days`` days a week starting on Monday."""

    opens: int = 9
    closes: int = 17
    days: int = 5

    def micros_until(self, timestamp: Column) -> Column:
        """Return working microseconds since ``REFERENCE_MONDAY``. Subtract two for a duration."""
        day_offset = date_diff(timestamp.cast("date"), lit(REFERENCE_MONDAY)).cast(
            "bigint"
        )
        weekday = pmod(day_offset, lit(7))
        full_days = floor(day_offset / 7) * self.days + least(weekday, lit(self.days))
        since_midnight = micros_between(
            timestamp.cast("date").cast("timestamp_ntz"), timestamp
        )
        since_opening = greatest(since_midnight - self.opens * MICROS_PER_HOUR, lit(0))
        partial_day = when(
            weekday < self.days, least(since_opening, lit(self._day))
        ).otherwise(0)
        return full_days * self._day + partial_day

    def first_moment_at(self, working_micros: Column) -> Column:
        """Invert :meth:`micros_until`. Day boundaries map to closing time, not the next opening."""
        partial_day = pmod(working_micros - 1, lit(self._day)) + 1
        full_days = call_function("div", working_micros - partial_day, lit(self._day))
        day_offset = floor(full_days / self.days) * 7 + pmod(full_days, lit(self.days))
        midnight = date_add(lit(REFERENCE_MONDAY), day_offset.cast("int")).cast(
            "timestamp_ntz"
        )
        since_midnight = self.opens * MICROS_PER_HOUR + partial_day
        return midnight + since_midnight * expr("INTERVAL '0.000001' SECOND")

    @property
    def _day(self) -> int:
        return (self.closes - self.opens) * MICROS_PER_HOUR
