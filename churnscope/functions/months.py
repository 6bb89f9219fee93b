"""UTC calendar-month arithmetic that does not depend on the session time zone.

A month is identified by ``idx = 12 * year + (month - 1)`` of its UTC calendar
date. Timestamps are turned into UTC dates through their epoch microseconds, and
month starts back into instants the same way, so results are identical whatever
``spark.sql.session.timeZone`` says.

Rule used by the churn metrics: a row is live at the start of month ``M`` when
``started_at < M <= ended_at``. Because a month start never lies after any instant
of its own month, that is exactly ``idx(started_at) + 1 <= idx(M) <= idx(ended_at)``,
so a point-in-interval range join becomes a bounded integer range per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

DEFAULT_AS_OF = "2026-09-30 12:00:00"
CURRENT_STATE_AS_OF = "2026-12-31 12:00:00"


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """Reporting time as an aware UTC datetime. ``None`` means now, resolved once."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def micros_of(as_of: str | dt.datetime | None) -> int:
    moment = parse_as_of(as_of)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant_lit(as_of: str | dt.datetime | None) -> Column:
    """A timestamp literal for the instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros_of(as_of)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    micros, day = F.unix_micros(ts), F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def month_index(ts: Column) -> Column:
    """Month number (12 * year + month - 1) of the UTC month containing ``ts``."""
    d = utc_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


def month_first_day(idx: Column) -> Column:
    """First calendar day (a DATE) of month ``idx``."""
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def month_start(idx: Column) -> Column:
    """First instant (UTC) of month ``idx`` as a timestamp."""
    return F.timestamp_micros(F.unix_date(month_first_day(idx)).cast("long") * F.lit(MICROS_PER_DAY))


def month_label(idx: Column, pattern: str) -> Column:
    """English label of month ``idx``, e.g. ``'MMM yyyy'`` gives ``'Sep 2026'``."""
    return F.date_format(month_first_day(idx), pattern)


@dataclass(frozen=True)
class MonthWindow:
    """The ``months`` UTC calendar months ending with the month that contains ``as_of``."""

    as_of: dt.datetime
    months: int

    @property
    def last(self) -> int:
        return self.as_of.year * 12 + self.as_of.month - 1

    @property
    def first(self) -> int:
        return self.last - self.months + 1

    @property
    def as_of_micros(self) -> int:
        return micros_of(self.as_of)

    def as_of_col(self) -> Column:
        return F.timestamp_micros(F.lit(self.as_of_micros))

    def start_micros(self) -> int:
        """Epoch micros of the first instant of the window."""
        return month_start_micros(self.first)

    def end_micros(self) -> int:
        """Epoch micros of the first instant after the window."""
        return month_start_micros(self.last + 1)

    def may_be_live(self) -> Column:
        """Pushable pre-filter: rows that can be live at some window month start.

        ``started_at`` before the last month start, and no end before the first
        one. Exact, not only a hint, so it can precede any live-month test.
        """
        last_start = F.timestamp_micros(F.lit(month_start_micros(self.last)))
        first_start = F.timestamp_micros(F.lit(self.start_micros()))
        return (F.col("started_at") < last_start) & (F.col("ended_at").isNull() | (F.col("ended_at") >= first_start))

    def contains(self, ts: Column) -> Column:
        """``ts`` lies in ``[window start, window end)``.

        Compared against timestamp literals, so Parquet can prune row groups and
        Catalyst can carry the range across equality joins.
        """
        start = F.timestamp_micros(F.lit(self.start_micros()))
        end = F.timestamp_micros(F.lit(self.end_micros()))
        return (ts >= start) & (ts < end)


def window(as_of: str | dt.datetime | None, months: int) -> MonthWindow:
    if months < 1:
        raise ValueError("months must be at least 1")
    return MonthWindow(parse_as_of(as_of), int(months))


def month_start_micros(idx: int) -> int:
    """Epoch micros of the first instant of month ``idx``."""
    year, month0 = divmod(idx, 12)
    return micros_of(dt.datetime(year, month0 + 1, 1, tzinfo=dt.timezone.utc))
