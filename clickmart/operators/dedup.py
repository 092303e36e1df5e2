"""First row per key in an explicit arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, for each non-NULL key, the row that comes first in ``order_by``.

    Rows with a NULL in any key column are all kept, one per input row: a NULL key never
    conflicts with another. ``order_by`` must identify rows (a topic position does).

    One grouped ``min`` over a struct that leads with the order columns. Spark combines
    it map-side before the shuffle, so a key repeated across many rows costs one row per
    map task and no group is ever collected into one task. A NULL-key row is grouped
    under its own position instead, so it stays a group of one and a flood of NULL keys
    is spread evenly over the tasks instead of landing in one.
    """
    keys = list(keys)
    order_by = list(order_by)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in order_by]
    payload = [c for c in columns if c not in keys]
    has_null_key = F.lit(False)
    for k in keys:
        has_null_key = has_null_key | F.col(k).isNull()

    position = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    ordered = F.struct(position.alias("_pos"), *[F.col(c) for c in payload])
    own_group = F.when(has_null_key, position).alias("_null_key_row")
    return (
        df.groupBy(*keys, own_group)
        .agg(F.min(ordered).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])
        .select(*columns)
    )
