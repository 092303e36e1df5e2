"""Insert-if-absent: append the rows whose key is not stored yet, never update.

Per batch: keep the first row per key in arrival order, drop keys the target already
holds, append the rest. Rows with a NULL key never conflict and are always appended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.dedup import first_per_key

# Above this many keys a batch is joined to the stored keys by a shuffle instead of
# being broadcast. A million UUID keys is roughly 60 MB on the executors.
DEFAULT_BROADCAST_MAX_KEYS = 1_000_000


def new_rows(
    batch: DataFrame,
    stored_keys: DataFrame,
    key: str,
    batch_rows: int | None = None,
    broadcast_max_keys: int = DEFAULT_BROADCAST_MAX_KEYS,
    probe_keys: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is NULL or absent from ``stored_keys``.

    Only the key matters, never stored content. When the batch is known to be small
    (``batch_rows`` at most ``broadcast_max_keys``) its keys are broadcast and probed
    against a scan of the stored key column, so the stored keys are never shuffled; the
    distinct hits, no more than the batch has keys, are then broadcast back to filter it. Larger batches use a plain
    shuffled anti-join. NULL-key rows are split off first so they never meet a join.
    ``probe_keys`` may supply a superset of the batch keys that is cheaper to compute
    (the keys of the undeduplicated batch).
    """
    keyed = batch.where(F.col(key).isNotNull())
    nulls = batch.where(F.col(key).isNull())
    if batch_rows is not None and batch_rows <= broadcast_max_keys:
        probe = (probe_keys if probe_keys is not None else keyed).select(key).where(F.col(key).isNotNull())
        hits = stored_keys.join(F.broadcast(probe), key, "left_semi")
        fresh = keyed.join(F.broadcast(hits.distinct()), key, "left_anti")
    else:
        fresh = keyed.join(stored_keys.select(key), key, "left_anti")
    return fresh.unionByName(nulls)


@dataclass
class BatchCounts:
    """Rows received in a batch and rows it actually appended."""

    received: int
    inserted: int
    table_created: bool = False
    skipped: bool = False


def insert_if_absent(
    batch: DataFrame,
    table,
    key: str,
    order_by: Sequence[str],
    tag: str | None = None,
    received: int | None = None,
    broadcast_max_keys: int = DEFAULT_BROADCAST_MAX_KEYS,
    null_key_sink=None,
) -> BatchCounts:
    """Append to ``table`` the first row of each key not already stored.

    ``table`` is any target with ``ensure``, ``stored_keys``, ``append`` and
    ``has_commit`` (a Parquet or JDBC event table). One with ``insert_new`` finds stored keys itself. An empty batch writes nothing and
    creates no table. ``tag`` names the commit so that a retried batch is not applied
    twice. With ``null_key_sink`` set, NULL-key rows go there instead of the table.
    """
    if received is None:
        received = batch.count()
    if received == 0:
        return BatchCounts(0, 0)
    created = table.ensure(batch.select(*table.columns))
    if tag is not None and table.has_commit(tag):
        return BatchCounts(received, table.committed_rows(tag) or 0, created, skipped=True)
    firsts = first_per_key(batch, [key], order_by, columns=[c for c in batch.columns if c not in order_by])
    candidates = firsts
    if null_key_sink is not None:
        null_key_sink(batch.where(F.col(key).isNull()))
        candidates = firsts.where(F.col(key).isNotNull())
    if hasattr(table, "insert_new"):
        return BatchCounts(received, table.insert_new(candidates, tag, batch, received), created)
    fresh = new_rows(candidates, table.stored_keys(key), key, received, broadcast_max_keys, probe_keys=batch)
    inserted = table.append(fresh.select(*table.columns), tag)
    return BatchCounts(received, inserted, created)
