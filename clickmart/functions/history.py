"""Expressions for versioned (type-2) history rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_id(key: Column, run_ts: Column) -> Column:
    """Lower-case hex MD5 of the key as text (empty for NULL), '|' and the run time.

    The run time is written as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC).
    """
    text = F.concat(
        F.coalesce(key.cast("string"), F.lit("")),
        F.lit("|"),
        F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"),
    )
    return F.md5(text)
