"""Time conversions and calendar attributes, all in the session zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds.

    A value whose microseconds don't fit 64 bits is no time and gives NULL, as one bad
    message must not stop a stream.
    """
    return F.when(ms.between(-(2**63 // 1000), 2**63 // 1000 - 1), F.timestamp_millis(ms))


def day_of_week(date: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(date) - 1).cast("int")


def day_type(date: Column) -> Column:
    """'Weekend' on Saturday and Sunday, else 'Weekday' (also for a NULL date)."""
    return F.when(day_of_week(date).isin(0, 6), "Weekend").otherwise("Weekday")


DAY_TYPES = ("Weekday", "Weekend")
