import pytest

from clickmart import fs
from clickmart.operators.insert import insert_if_absent
from clickmart.sources.tables import ParquetEventTable

SCHEMA = "event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint, seq int"


def insert(spark, table, ids, amount=1.0):
    rows = [(i, 1, None, "", None, amount, None, n) for n, i in enumerate(ids)]
    insert_if_absent(spark.createDataFrame(rows, SCHEMA), table, "event_id", ["seq"])


def rows(table):
    return sorted(map(repr, table.read().collect()))


@pytest.fixture()
def table(spark, scratch):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    insert(spark, table, ["a", "b", None, None])
    insert(spark, table, ["b", "c", None], float("nan"))
    insert(spark, table, ["d"])
    return table


def test_compaction_keeps_the_bag_of_rows_in_fewer_files(table):
    before, files = rows(table), len(table.read().inputFiles())
    table.compact()
    assert rows(table) == before and len(before) == 7
    assert len(table.read().inputFiles()) == 1 < files
    table.compact()
    assert rows(table) == before


def test_inserts_after_a_compaction_skip_stored_ids(spark, table):
    before = rows(table)
    table.compact()
    insert(spark, table, ["a", "d", "e"])
    assert len(rows(table)) == len(before) + 1
    table.compact()
    assert len(rows(table)) == len(before) + 1
    assert len(table.read().inputFiles()) == 1


def test_interrupted_compaction_changes_nothing(table, monkeypatch):
    before = rows(table)
    with monkeypatch.context() as broken:
        broken.setattr(fs, "rename", lambda *args: False)
        with pytest.raises(OSError):
            table.compact()
    assert rows(table) == before
    table.compact()
    assert rows(table) == before
