"""Date and time helpers. The session time zone is UTC, so dates are UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text formats accepted for request times, tried in order (ISO forms first).
EVENT_TIME_FORMATS = [
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(col, now) -> tuple[Column, Column]:
    """Parse request time text. NULL means ``now``; unparseable text is rejected.

    Returns ``(time, ok)`` where ``ok`` is false for text no format accepts.
    """
    text = _c(col)
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in EVENT_TIME_FORMATS])
    time = F.when(text.isNull(), F.lit(now).cast("timestamp")).otherwise(parsed)
    return time, time.isNotNull()


def partition_key(col, grain: str = "hour") -> Column:
    """The hourly (``yyyy-MM-ddTHH:00:00``) or daily (``yyyy-MM-dd``) key of a time."""
    fmt = "yyyy-MM-dd'T'HH:00:00" if grain == "hour" else "yyyy-MM-dd"
    return F.date_format(_c(col), fmt)


def bucket(col, unit: str) -> Column:
    """Start of the UTC hour, day or minute holding a time."""
    return F.date_trunc(unit, _c(col))


def bucket_end(start: Column, unit: str) -> Column:
    """Exclusive end of a bucket that starts at ``start``."""
    step = {"minute": "INTERVAL 1 MINUTE", "hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}[unit]
    return start + F.expr(step)


def grain_unit(grain: str) -> str:
    """Map ``hourly``/``daily`` (or ``hour``/``day``) to a ``date_trunc`` unit."""
    return {"hourly": "hour", "hour": "hour", "daily": "day", "day": "day"}[grain]
