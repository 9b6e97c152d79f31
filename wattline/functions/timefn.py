"""Time expressions on wall-clock ``timestamp_ntz`` values.

Hours and days are local clock values with no time zone, so nothing here goes
through the session time zone: elapsed time is an exact interval cast to
seconds, and calendar parts come from the stored wall-clock fields.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.numeric import round_ratio


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO string.

    Built from its text, so no session time zone is involved.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp (bigint).

    Built from the date and clock fields in plain integer arithmetic, so it
    never passes through the session time zone.
    """
    t = _c(ts)
    day_us = F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
    clock_us = (F.hour(t) * 60 + F.minute(t)).cast("bigint") * F.lit(60_000_000)
    # Seconds of a minute have 8 digits at most, so a double holds them well enough to round exactly.
    second_us = F.floor(F.date_part(F.lit("SECOND"), t).cast("double") * 1e6 + 0.5)
    return day_us + clock_us + second_us


def elapsed_micros(later, earlier) -> Column:
    """Exact microseconds from ``earlier`` to ``later`` as ``decimal(38,0)``."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("decimal(20,0)")


def micros_to_minutes(micros) -> Column:
    """Whole minutes, rounded half away from zero."""
    return round_ratio(_c(micros), F.lit(Decimal(60_000_000)), 0).cast("bigint")


def ts_period(ts, period) -> Column:
    """Half-open ``[start, end)`` filter on a timestamp; either end optional."""
    cond = F.lit(True)
    if period:
        start, end = period
        if start is not None:
            cond = cond & (_c(ts) >= ts_literal(start))
        if end is not None:
            cond = cond & (_c(ts) < ts_literal(end))
    return cond


def date_period(day, period) -> Column:
    """Half-open ``[start, end)`` filter on a date; either end optional."""
    cond = F.lit(True)
    if period:
        start, end = period
        if start is not None:
            cond = cond & (_c(day) >= date_literal(start))
        if end is not None:
            cond = cond & (_c(day) < date_literal(end))
    return cond


def is_off_hours(ts, open_hour: int = 6, close_hour: int = 22) -> Column:
    """True outside business hours: from ``close_hour`` to before ``open_hour``.

    22:00 is off-hours and 06:00 is not, with the defaults.
    """
    return ~F.hour(_c(ts)).between(open_hour, close_hour - 1)


def weekday_sunday0(ts) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def month_start(day) -> Column:
    return F.trunc(_c(day), "month")
