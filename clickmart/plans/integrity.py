"""Validation of a stored type-2 history without pairing versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_problems(history: DataFrame, key: str = "user_key") -> DataFrame:
    """One row per (key, problem) with the number of rows involved.

    Problems: 'no_open', 'multiple_open', 'overlap' (intervals that intersect, an open
    end counting as infinite), 'empty_interval' (valid_to not after valid_from) and
    'duplicate_scd_id'. Overlaps are found in one ordered pass per key: sorted by start,
    a version overlaps an earlier one exactly when it starts before the latest end seen
    so far, and is overlapped by a later one exactly when the next version starts before
    its own end. No pairs of versions are ever formed.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    end = F.coalesce(F.col("valid_to"), far)
    rows = history.select(key, "scd_id", "valid_from", "valid_to", end.alias("_end"))

    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("valid_to").isNull(), 1)).alias("_open"),
        F.count(F.when(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")), 1)).alias("_empty"),
    )
    no_open = per_key.where(F.col("_open") == 0).select(key, F.lit("no_open").alias("problem"),
                                                         F.col("_rows").alias("rows"))
    multiple_open = per_key.where(F.col("_open") > 1).select(key, F.lit("multiple_open").alias("problem"),
                                                              F.col("_open").alias("rows"))
    empty = per_key.where(F.col("_empty") > 0).select(key, F.lit("empty_interval").alias("problem"),
                                                       F.col("_empty").alias("rows"))

    proper = rows.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    w = Window.partitionBy(key).orderBy("valid_from", "_end", "scd_id")
    earlier_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("valid_from").over(w)
    flagged = proper.select(
        key,
        ((F.col("valid_from") < earlier_end) | (next_start < F.col("_end"))).alias("_overlaps"),
    )
    overlap = (
        flagged.where(F.coalesce(F.col("_overlaps"), F.lit(False)))
        .groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .select(key, F.lit("overlap").alias("problem"), "rows")
    )

    dup = rows.select(key, F.count(F.lit(1)).over(Window.partitionBy("scd_id")).alias("_n"), "scd_id")
    duplicate = (
        dup.where(F.col("_n") > 1).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .select(key, F.lit("duplicate_scd_id").alias("problem"), "rows")
    )
    return (no_open.unionByName(multiple_open).unionByName(overlap).unionByName(empty)
            .unionByName(duplicate).select(key, "problem", F.col("rows").cast("bigint")))
