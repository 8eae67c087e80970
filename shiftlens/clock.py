"""The explicit clock every feature job runs against.

Features are computed "as of" a point in time instead of the wall clock, so a
run can be repeated or backfilled. ``today`` is the calendar date of ``as_of``
and ``ds`` (the feature date stamped on every vector) is the day before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-03-15 12:00:00"


def _parse(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


@dataclass(frozen=True)
class Clock:
    """A fixed clock; all literals are zoneless so the session zone never matters."""

    as_of_value: dt.datetime

    @classmethod
    def at(cls, value: str | dt.datetime | dt.date | None = None) -> "Clock":
        if value is None:
            return cls(dt.datetime.utcnow().replace(microsecond=0))
        return cls(_parse(value))

    @property
    def today_value(self) -> dt.date:
        return self.as_of_value.date()

    @property
    def ds_value(self) -> dt.date:
        return self.today_value - dt.timedelta(days=1)

    @property
    def as_of(self) -> Column:
        return F.lit(self.as_of_value.isoformat(sep=" ")).cast("timestamp_ntz")

    @property
    def today(self) -> Column:
        return F.lit(self.today_value.isoformat()).cast("date")

    @property
    def midnight(self) -> Column:
        """Midnight at the start of ``today`` as a zoneless timestamp."""
        return F.lit(self.today_value.isoformat() + " 00:00:00").cast("timestamp_ntz")

    @property
    def ds(self) -> Column:
        return F.lit(self.ds_value.isoformat()).cast("date")

    def days_before_midnight(self, days: int) -> Column:
        day = self.today_value - dt.timedelta(days=days)
        return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def month_starts(first: str | dt.datetime | dt.date, last: str | dt.datetime | dt.date) -> list[Clock]:
    """Clocks at midnight on the first day of every month from ``first`` to ``last``, both included."""
    lo, hi = _parse(first), _parse(last)
    months = range(lo.year * 12 + lo.month - 1, hi.year * 12 + hi.month)
    return [Clock(day) for day in (dt.datetime(m // 12, m % 12 + 1, 1) for m in months) if lo <= day]
