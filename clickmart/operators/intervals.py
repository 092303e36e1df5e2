"""Point-in-time (interval) join of events to versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    take: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Attach to each event the version of its key with valid_from <= ts < valid_to.

    An open version (``valid_to`` NULL) extends forever. Events with no covering version
    keep NULL in the ``take`` columns. With non-overlapping versions each event matches
    at most one, so the output has one row per event.

    The join is an equi-join on the key with the interval as a residual condition. The
    versions side is small next to the events; adaptive execution broadcasts it when its
    measured size allows and otherwise splits oversized key partitions of the events
    (a heavy user) across tasks, replicating only that key's few versions.
    """
    v = versions.select(
        F.col(key).alias("_vk"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
    )
    cond = (
        (F.col(key) == F.col("_vk"))
        & (F.col("_vf") <= F.col(ts))
        & (F.col("_vt").isNull() | (F.col(ts) < F.col("_vt")))
    )
    joined = events.join(v, cond, "left")
    return joined.select(*events.columns, *[F.col(f"_v_{c}").alias(c) for c in take])
