"""Calendar column functions: date parts, flags and integer-date conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(c: Column | str) -> Column:
    """Parse an integer ``YYYYMMDD`` date into a DATE; anything but a real day gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def to_yyyymmdd(c: Column | str) -> Column:
    """Format a DATE as the integer ``YYYYMMDD``."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def weekday(c: Column | str, week_start: str = "monday") -> Column:
    """Day of the week from 0: Monday 0 to Sunday 6, or Sunday 0 to Saturday 6."""
    c = F.col(c) if isinstance(c, str) else c
    if week_start == "monday":
        return F.weekday(c)
    if week_start == "sunday":
        return F.dayofweek(c) - 1
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")


def days_in_month(c: Column | str) -> Column:
    """The true length of the date's month."""
    c = F.col(c) if isinstance(c, str) else c
    return F.dayofmonth(F.last_day(c))


def date_parts(c: Column | str, week_start: str = "sunday", prefix: str = "") -> dict[str, Column]:
    """Year, month, day of month, weekday, ISO week and quarter, as INT columns."""
    c = F.col(c) if isinstance(c, str) else c
    return {
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}day_of_month": F.dayofmonth(c),
        f"{prefix}day_of_week": weekday(c, week_start).cast("int"),
        f"{prefix}week_of_year": F.weekofyear(c),
        f"{prefix}quarter": F.quarter(c),
    }


def day_name(c: Column | str) -> Column:
    """English weekday name, such as 'Monday'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "EEEE")


def calendar_flags(c: Column | str) -> dict[str, Column]:
    """0/1 flags: weekend, month start (day <= 7), month end (day >= 23), payday (15, 30, 31)."""
    c = F.col(c) if isinstance(c, str) else c
    dom = F.dayofmonth(c)
    dow = F.dayofweek(c)
    return {
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0),
        "is_month_start": F.when(dom <= 7, 1).otherwise(0),
        "is_month_end": F.when(dom >= 23, 1).otherwise(0),
        "is_payday": F.when(dom.isin(15, 30, 31), 1).otherwise(0),
    }
