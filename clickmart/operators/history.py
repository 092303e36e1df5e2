"""Type-2 history (slowly changing dimension) with the check strategy.

A history row is a version of one key: tracked and untracked attributes, a version id
``scd_id``, ``updated_at`` (the run that wrote it) and the interval
``[valid_from, valid_to)``; ``valid_to`` is NULL for the open version.

For a snapshot taken at run time ``t``:

* key without an open version            -> insert an open version from ``t``
* a tracked column differs (NULL counts)  -> close the open version at ``t``, insert a new one
* tracked columns equal                   -> nothing (untracked changes are not written)
* key absent from the snapshot            -> nothing; the version stays open

Keys are matched null-safely, so a NULL key is one key. Should a stored history hold several
open versions of a key, the latest (by ``valid_from``, then ``scd_id``) is the current one; the
next run closes the others at its run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.history import version_id

HISTORY_META = ("scd_id", "updated_at", "valid_from", "valid_to")


def _null_safe_differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    cond = F.lit(False)
    for x, y in zip(a, b):
        cond = cond | ~x.eqNullSafe(y)
    return cond


def current_versions(opened: DataFrame, key: str) -> DataFrame:
    """One open version per key: the latest, the rest being leftovers of an earlier fault."""
    latest = F.max(F.struct("valid_from", "scd_id", F.struct(*opened.columns).alias("_row")))
    return opened.groupBy(key).agg(latest.alias("_latest")).select("_latest._row.*")


def change_set(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    check_cols: Sequence[str],
) -> DataFrame:
    """Classify every key of the open versions or the snapshot.

    Output: ``key``, ``change`` ('new', 'changed', 'unchanged', 'missing'), then
    ``old_<c>`` and ``new_<c>`` for each tracked column.
    """
    opened = current_versions(history.where(F.col("valid_to").isNull()), key).select(
        F.col(key).alias("_ok"), F.lit(True).alias("_in_open"), *[F.col(c).alias(f"old_{c}") for c in check_cols]
    )
    current = snapshot.select(
        F.col(key).alias("_nk"), F.lit(True).alias("_in_snap"), *[F.col(c).alias(f"new_{c}") for c in check_cols]
    )
    joined = opened.join(current, opened["_ok"].eqNullSafe(current["_nk"]), "full_outer")
    differs = _null_safe_differs([F.col(f"old_{c}") for c in check_cols], [F.col(f"new_{c}") for c in check_cols])
    change = (
        F.when(F.col("_in_open").isNull(), "new")
        .when(F.col("_in_snap").isNull(), "missing")
        .when(differs, "changed")
        .otherwise("unchanged")
    )
    return joined.select(
        F.when(F.col("_in_open").isNull(), F.col("_nk")).otherwise(F.col("_ok")).alias(key),
        change.alias("change"),
        *[F.col(f"old_{c}") for c in check_cols],
        *[F.col(f"new_{c}") for c in check_cols],
    )


def _utc(value: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; naive values are local times, as PySpark returns them."""
    return value.astimezone(dt.timezone.utc)


def validate_runs(history: DataFrame, snapshots: DataFrame, key: str, run_col: str,
                  first_run=None, unique_keys: bool = False) -> None:
    """Reject a run earlier than the stored history and a run with two rows for one key.

    ``first_run`` (when the run time is known) and ``unique_keys`` (when the snapshot is
    distinct on the key by construction) skip the jobs that would establish them.
    """
    last_stored = history.agg(F.max("updated_at").alias("m")).collect()[0]["m"]
    if first_run is None:
        first_run = snapshots.agg(F.min(run_col).alias("m")).collect()[0]["m"]
    if last_stored is not None and first_run is not None and _utc(first_run) < _utc(last_stored):
        raise ValueError(f"snapshot run {first_run} is earlier than the stored history ({last_stored})")
    if unique_keys:
        return
    repeated = snapshots.groupBy(run_col, key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"snapshot run {repeated[0][run_col]} holds key {repeated[0][key]!r} more than once")


def apply_snapshot_runs(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    check_cols: Sequence[str],
    attr_cols: Sequence[str],
    run_col: str = "run_ts",
    validate: bool = True,
    first_run=None,
    unique_keys: bool = False,
) -> DataFrame:
    """Apply one or more snapshot runs, in ``run_col`` order, to a stored history.

    ``snapshots`` holds rows of ``run_col``, ``key``, ``attr_cols`` and ``check_cols``;
    exact repeats are counted once. The result is the full history after the last run:
    stored versions (the open one possibly closed) and the inserted versions.

    All runs are applied in one pass: the open versions and the snapshot rows of each
    key are ordered in time in one window, a snapshot row starts a version when its
    tracked columns differ from the row before it (or when it is the key's first), and
    each version ends where the key's next version starts. Closed stored versions are
    passed through untouched. The window holds one row per key and run, so its size is
    bounded by the number of runs, not by the data.
    """
    value_cols = list(dict.fromkeys([*attr_cols, *check_cols]))
    snaps = snapshots.select(run_col, key, *value_cols).distinct()
    if validate:
        validate_runs(history, snaps, key, run_col, first_run, unique_keys)

    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    out_cols = [key, *value_cols, *HISTORY_META]

    steps = open_rows.select(
        key, *value_cols, "scd_id", "updated_at", "valid_from",
        F.lit(0).alias("_src"), F.col("valid_from").alias("_ts"),
    ).unionByName(
        snaps.select(
            key, *value_cols,
            F.lit(None).cast("string").alias("scd_id"),
            F.lit(None).cast("timestamp").alias("updated_at"),
            F.lit(None).cast("timestamp").alias("valid_from"),
            F.lit(1).alias("_src"), F.col(run_col).alias("_ts"),
        )
    )
    by_time = Window.partitionBy(key).orderBy("_src", "_ts", "scd_id")
    prev = [F.lag(F.col(c)).over(by_time) for c in check_cols]
    has_prev = F.lag(F.lit(1)).over(by_time).isNotNull()
    starts = (F.col("_src") == 1) & (~has_prev | _null_safe_differs([F.col(c) for c in check_cols], prev))
    # An open version that another open one follows ends at the key's first run, not at that one's start.
    followed = F.lead("_src").over(by_time) == 0
    first_run_of_key = F.min(F.when(F.col("_src") == 1, F.col("_ts"))).over(Window.partitionBy(key))
    steps = steps.withColumn("_starts", starts).withColumn("_first_run", first_run_of_key)
    versions = steps.where((F.col("_src") == 0) | F.col("_starts"))
    versions = versions.withColumn("_next", F.when(followed, F.col("_first_run")).otherwise(F.lead("_ts").over(by_time)))

    stored_open = versions.where(F.col("_src") == 0).select(
        key, *value_cols, "scd_id", "updated_at", "valid_from", F.col("_next").alias("valid_to")
    )
    inserted = versions.where(F.col("_src") == 1).select(
        key, *value_cols,
        version_id(F.col(key), F.col("_ts")).alias("scd_id"),
        F.col("_ts").alias("updated_at"),
        F.col("_ts").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )
    return closed.select(*out_cols).unionByName(stored_open.select(*out_cols)).unionByName(inserted.select(*out_cols))


def snapshot_at(
    history: DataFrame,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    attr_cols: Sequence[str],
    as_of,
    unique_keys: bool = False,
) -> DataFrame:
    """Apply one snapshot ``current`` taken at ``as_of`` (a timestamp value)."""
    snaps = current.select(F.lit(as_of).cast("timestamp").alias("_run"), *current.columns)
    return apply_snapshot_runs(history, snaps, key, check_cols, attr_cols, run_col="_run",
                               first_run=as_of, unique_keys=unique_keys)


def as_of(history: DataFrame, instant, key: str, cols: Sequence[str]) -> DataFrame:
    """The version of each key valid at ``instant``: valid_from <= instant < valid_to."""
    t = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(valid).select(key, *cols)


def empty_history(spark, key_type: str, value_cols: Sequence[tuple[str, str]]) -> DataFrame:
    """An empty history with the given key and value columns."""
    fields = [f"{key_type}"] + [f"{n} {t}" for n, t in value_cols]
    schema = ", ".join(fields + ["scd_id string", "updated_at timestamp", "valid_from timestamp", "valid_to timestamp"])
    return spark.createDataFrame([], schema)
