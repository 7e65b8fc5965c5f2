"""Event-time column expressions: epoch-aligned windows in exact integer math.

All window arithmetic is done on microseconds since the epoch with ``pmod``
so boundaries are exact (no floating-point division) and timestamps before
the epoch land in the right window.  Every function returns a ``Column`` and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def in_timestamp_range(millis: Column) -> Column:
    """Whether milliseconds since the epoch lie in the years 1 to 9999, which timestamps can hold."""
    return millis.between(-62_135_596_800_000, 253_402_300_799_999)


def from_millis(millis: Column) -> Column:
    """The timestamp of milliseconds since the epoch, null where no timestamp can hold them."""
    return F.when(in_timestamp_range(millis), F.timestamp_millis(millis))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def fixed_window_start(ts: Column | str, size_us: int, offset_us: int = 0) -> Column:
    """Start of the fixed window ``[k*size + offset, (k+1)*size + offset)`` holding ``ts``."""
    us = micros(ts)
    return from_micros(us - F.pmod(us - F.lit(offset_us), F.lit(size_us)))


def sliding_window_starts(ts: Column | str, size_us: int, period_us: int) -> Column:
    """Array of starts of every window ``[k*period, k*period + size)`` covering ``ts``.

    Exploding it assigns a row to each sliding window, as a hop window does.
    """
    us = micros(ts)
    last = us - F.pmod(us, F.lit(period_us))
    span = ((size_us + period_us - 1) // period_us - 1) * period_us
    starts = F.sequence(last - F.lit(span), last, F.lit(period_us))
    return F.transform(
        F.filter(starts, lambda s: s > us - F.lit(size_us)), lambda s: from_micros(s)
    )


def add_micros(ts: Column | str, delta_us: int | Column) -> Column:
    d = delta_us if isinstance(delta_us, Column) else F.lit(delta_us)
    return from_micros(micros(ts) + d)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference in seconds, as a double with microsecond precision."""
    return (micros(later) - micros(earlier)) / F.lit(1e6)


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Text of ``ts`` as UTC wall-clock time, whatever the session time zone.

    Built from exact UTC parts (the calendar date of the epoch day, the time
    of day from microseconds), so daylight-saving gaps in the session zone
    cannot shift it.  ``pattern`` may use yyyy, MM, dd, HH, mm, ss and quoted
    literal text.
    """
    us = micros(ts)
    d = F.date_from_unix_date(F.floor(us / F.lit(DAY)).cast("int"))
    of_day = F.pmod(us, F.lit(DAY))
    parts = {
        "yyyy": F.lpad(F.year(d).cast("string"), 4, "0"),
        "MM": F.lpad(F.month(d).cast("string"), 2, "0"),
        "dd": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        "HH": F.lpad(F.floor(of_day / F.lit(HOUR)).cast("string"), 2, "0"),
        "mm": F.lpad(F.floor(F.pmod(of_day, F.lit(HOUR)) / F.lit(MINUTE)).cast("string"), 2, "0"),
        "ss": F.lpad(F.floor(F.pmod(of_day, F.lit(MINUTE)) / F.lit(SECOND)).cast("string"), 2, "0"),
    }
    pieces, i = [], 0
    while i < len(pattern):
        if pattern[i] == "'":
            j = pattern.index("'", i + 1)
            pieces.append(F.lit(pattern[i + 1:j]))
            i = j + 1
            continue
        token = next((t for t in parts if pattern.startswith(t, i)), None)
        if token:
            pieces.append(parts[token])
            i += len(token)
        else:
            pieces.append(F.lit(pattern[i]))
            i += 1
    return F.concat(*pieces)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY)).cast("int"))


def day_start(ts: Column | str) -> Column:
    return fixed_window_start(ts, DAY)


def month_start(ts: Column | str) -> Column:
    """First instant (UTC) of the calendar month holding ``ts``."""
    d = utc_date(ts)
    return F.make_timestamp(F.year(d), F.month(d), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def next_month_start(ts: Column | str) -> Column:
    d = F.add_months(F.trunc(utc_date(ts), "month"), 1)
    return F.make_timestamp(F.year(d), F.month(d), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


# 1970-01-05, the first Monday after the epoch, as microseconds.
_FIRST_MONDAY_US = 4 * DAY


def week_start_monday(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return fixed_window_start(ts, 7 * DAY, _FIRST_MONDAY_US)


def iso_weekday(ts: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday, in UTC."""
    days = F.floor(micros(ts) / F.lit(DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
