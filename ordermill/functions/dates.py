"""Date expressions.

Order times arrive as text in several shapes (ISO with `T` or a space, a trailing
`Z` or offset, fractions of a second, US month-first, empty). The order date is
the calendar day written at the start of the text, with no zone conversion, so
the same order lands on the same day whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def order_date_of(ts: Column | str) -> Column:
    """Date in the first ten characters of an order timestamp, else NULL.

    The ten characters must read `YYYY-MM-DD` and name a real calendar day
    (`2025-02-30` gives NULL). Whatever follows them (time, zone, fraction) is
    ignored. NULL, empty and any other layout give NULL rather than an error.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def order_time_of(ts: Column | str) -> Column:
    """Time in the first 19 characters of an order timestamp, else NULL.

    They must read `YYYY-MM-DD`, a `T` or a space, and `HH:MM:SS`, and name a
    real time. A zone or fraction after them is ignored.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    head = F.substring(col, 1, 19)
    return F.when(head.rlike(_ISO_TIME), F.translate(head, "T", " ").try_cast("timestamp_ntz"))


def seconds_of(time: Column) -> Column:
    """Seconds from 1970 to a time without a zone, the same in every session time zone."""
    days = F.unix_date(time.cast("date")).cast("bigint")
    return days * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60 + F.second(time)


def day_of_week_sunday0(d: Column) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(d) - 1).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of a date, named as in the date dimension."""
    dow = day_of_week_sunday0(d)
    return [
        d.alias("date_key"),
        dow.alias("day_of_week"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        dow.isin(0, 6).alias("is_weekend"),
    ]


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar months from `earlier`'s month to `later`'s month."""
    return ((F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))).cast("int")
