"""UTC instants passed between Python and Spark without time-zone surprises.

Watermarks and run bounds travel as epoch microseconds: Spark compares and stores them as
``timestamp`` values, Python sees plain integers, and neither the session nor the process
time zone can shift them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Initial bookmark of every process: 1999-12-31 00:00:00.313 UTC.
INITIAL_WATERMARK = "1999-12-31 00:00:00.313"


def to_micros(value: str | datetime | int) -> int:
    """Epoch microseconds of a UTC instant given as text, an aware or naive-UTC datetime, or micros."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        if text.endswith("+00:00"):
            text = text[:-6]
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if ":" in text else "%Y-%m-%d")
        value = datetime.strptime(text, fmt)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int) -> datetime:
    """Aware UTC datetime of epoch microseconds."""
    return datetime.fromtimestamp(micros // 1_000_000, tz=timezone.utc).replace(microsecond=micros % 1_000_000)


def ts_lit(value: str | datetime | int) -> Column:
    """A ``timestamp`` literal for a UTC instant."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def day_micros(day: str) -> int:
    """Epoch microseconds of 00:00 UTC of a ``yyyy-MM-dd`` day."""
    return to_micros(day)


def next_midnight(time: str) -> Column:
    """The first 00:00 at or after each time of a column, in the session's time zone."""
    day = F.date_trunc("day", time)
    return F.when(F.col(time) == day, day).otherwise(day + F.expr("interval 1 day"))
