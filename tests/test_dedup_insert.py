import pytest
from pyspark.sql import functions as F

from clickmart.functions.events import EVENT_COLUMNS
from clickmart.operators.dedup import first_per_key
from clickmart.operators.insert import insert_if_absent, new_rows
from clickmart.sources.tables import ParquetEventTable

SCHEMA = "event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint"


def batch(spark, rows):
    """(event_id, amount) rows in arrival order, with a sequence column."""
    full = [(i, k, None, None, None, None, a, None) for i, (k, a) in enumerate(rows)]
    return spark.createDataFrame(full, "seq int, " + SCHEMA)


def stored(table):
    return sorted(((r["event_id"], r["amount"]) for r in table.read().collect()), key=repr)


def test_first_per_key_keeps_earliest_and_all_null_keys(spark):
    df = batch(spark, [("a", 1.0), ("b", 5.0), ("a", 2.0), (None, 1.0), (None, 1.0), ("A", 3.0)])
    out = first_per_key(df, ["event_id"], ["seq"], columns=list(EVENT_COLUMNS))
    got = sorted(((r["event_id"], r["amount"]) for r in out.collect()), key=repr)
    assert got == sorted([("a", 1.0), ("b", 5.0), (None, 1.0), (None, 1.0), ("A", 3.0)], key=repr)


def test_insert_if_absent_cases(spark, scratch):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    counts = insert_if_absent(batch(spark, []), table, "event_id", ["seq"])
    assert (counts.received, counts.inserted) == (0, 0) and not table.exists()

    counts = insert_if_absent(batch(spark, [("a", 1.0), ("a", 2.0)]), table, "event_id", ["seq"])
    assert (counts.received, counts.inserted, counts.table_created) == (2, 1, True)
    assert stored(table) == [("a", 1.0)]

    counts = insert_if_absent(batch(spark, [("a", 9.0), ("b", 2.0)]), table, "event_id", ["seq"])
    assert (counts.received, counts.inserted) == (2, 1)
    assert stored(table) == [("a", 1.0), ("b", 2.0)]


def test_null_keys_never_conflict(spark, scratch):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    insert_if_absent(batch(spark, [(None, 1.0)]), table, "event_id", ["seq"])
    insert_if_absent(batch(spark, [(None, 1.0), (None, 1.0)]), table, "event_id", ["seq"])
    assert stored(table) == [(None, 1.0)] * 3


def test_retried_tag_is_applied_once(spark, scratch):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    rows = batch(spark, [("a", 1.0), (None, 2.0)])
    first = insert_if_absent(rows, table, "event_id", ["seq"], tag="batch-x-1")
    again = insert_if_absent(rows, table, "event_id", ["seq"], tag="batch-x-1")
    assert first.inserted == 2 and again.skipped and again.inserted == 2
    assert stored(table) == sorted([("a", 1.0), (None, 2.0)], key=repr)


def test_broadcast_and_shuffle_paths_agree(spark):
    df = batch(spark, [("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 4.0)]).drop("seq")
    keys = spark.createDataFrame([("b",), ("x",)], "event_id string")
    small = new_rows(df, keys, "event_id", batch_rows=4, broadcast_max_keys=10)
    large = new_rows(df, keys, "event_id", batch_rows=None)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)
    assert sorted(r["event_id"] or "" for r in small.collect()) == ["", "a", "c"]


def test_broadcast_path_does_not_shuffle_stored_keys(spark, scratch):
    spark.range(1000).select(F.col("id").cast("string").alias("event_id")).write.parquet(f"{scratch}/keys")
    keys = spark.read.parquet(f"{scratch}/keys")
    df = batch(spark, [("1", 1.0), ("zz", 2.0)]).drop("seq")
    plan = new_rows(df, keys, "event_id", batch_rows=2)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_failed_commit_raises_and_a_retry_stores_every_row_once(spark, scratch, monkeypatch):
    from clickmart import fs

    table = ParquetEventTable(spark, f"{scratch}/raw")
    rows = batch(spark, [("a", 1.0), (None, 2.0)])
    table.ensure(rows)
    with monkeypatch.context() as broken:
        broken.setattr(fs, "rename", lambda *args: False)
        with pytest.raises(OSError):
            insert_if_absent(rows, table, "event_id", ["seq"], tag="batch-y-1")
    assert table.read().count() == 0
    assert insert_if_absent(rows, table, "event_id", ["seq"], tag="batch-y-1").inserted == 2
    assert stored(table) == sorted([("a", 1.0), (None, 2.0)], key=repr)
