"""Time conversions and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the day numbers in arrival records (SAS dates).
SAS_EPOCH = "1960-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp cut to the whole second."""
    return F.timestamp_seconds(F.floor(_col(c) / F.lit(1000)))


def to_event_time(c: Column | str, unit: str = "ms") -> Column:
    """Epoch number or ISO-8601 text to a timestamp.

    ``unit`` is ``'s'``, ``'ms'`` (milliseconds kept), ``'ms_to_s'`` (cut to
    the second) or ``'iso'`` (text; unreadable values become NULL).
    """
    c = _col(c)
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c.cast("long"))
    if unit == "ms_to_s":
        return epoch_ms_to_second(c)
    if unit == "iso":
        return F.try_to_timestamp(c)
    raise ValueError(f"unknown time unit {unit!r}")


def day_offset_to_date(c: Column | str, zero_as_null: bool = True) -> Column:
    """Day number counted from 1960-01-01 to a date; 0 gives NULL when asked.

    NaN and numbers beyond about 27,000 years give NULL rather than an error.
    """
    c = _col(c)
    usable = F.when(~F.isnan(c) & (F.abs(c) < F.lit(1e7)), c)
    days = F.floor(usable).try_cast("int")
    out = F.date_add(F.lit(SAS_EPOCH).cast("date"), days)
    if zero_as_null:
        out = F.when(c != 0, out)
    return out


def weekday_number(c: Column | str, first_day: str = "monday") -> Column:
    """Weekday 0-6 counted from Monday (default) or from Sunday."""
    c = _col(c)
    if first_day == "monday":
        return F.weekday(c)
    if first_day == "sunday":
        return F.dayofweek(c) - 1
    raise ValueError(f"first_day must be 'monday' or 'sunday', not {first_day!r}")


def calendar_parts(c: Column | str, first_day: str = "monday", with_hour: bool = True) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp or date."""
    c = _col(c)
    parts = {}
    if with_hour:
        parts["hour"] = F.hour(c)
    parts.update(
        day=F.dayofmonth(c),
        week=F.weekofyear(c),
        month=F.month(c),
        year=F.year(c),
        weekday=weekday_number(c, first_day),
    )
    return parts


def date_key(c: Column | str) -> Column:
    """A date as its 'yyyy-MM-dd' text key."""
    return F.date_format(_col(c), "yyyy-MM-dd")
