"""Snapshot runs in any order give one history."""

import datetime as dt
from itertools import permutations

import pytest

from clickmart.operators import history as scd
from clickmart.plans.late_runs import LateRunHistory

SCHEMA = "run_ts timestamp, user_key int, user_id string, user_name string, segment string"
RUNS = {
    1: [(1, "New"), (2, None), (3, "Active"), (None, "New")],
    # User 1 is as before, user 2 gets a text, user 3 is missing.
    2: [(1, "New"), (2, ""), (2, "")],
    3: [(1, "Active"), (3, "New"), (4, "New")],
}


def run(spark, day):
    return spark.createDataFrame([(dt.datetime(2026, 3, day), k, f"U{k}", f"name {day}", s) for k, s in RUNS[day]], SCHEMA)


def rows(df):
    return sorted(map(str, df.select("user_key", "user_name", "segment", "scd_id", "updated_at", "valid_from", "valid_to").collect()))


@pytest.fixture(scope="module")
def base(spark):
    empty = scd.empty_history(spark, "user_key int", [("user_id", "string"), ("user_name", "string"), ("segment", "string")])
    old = spark.createDataFrame([(dt.datetime(2026, 2, 1), 1, "U1", "old", "Premium")], SCHEMA)
    return scd.apply_snapshot_runs(empty, old, "user_key", ["segment"], ["user_id", "user_name"])


def late(spark, folder, base, name):
    found = LateRunHistory(spark, folder, name, "user_key", ["segment"], ["user_id", "user_name"])
    found.start(base)
    return found


def test_every_order_gives_the_history_of_runs_in_time_order(spark, base, tmp_path):
    union = run(spark, 1).unionByName(run(spark, 2)).unionByName(run(spark, 3))
    expected = rows(scd.apply_snapshot_runs(base, union, "user_key", ["segment"], ["user_id", "user_name"]))
    for i, order in enumerate(list(permutations(RUNS))[1:]):
        history = late(spark, str(tmp_path / str(i)), base, f"late_{i}")
        assert rows(history.read()) == rows(base)
        for n, day in enumerate(order, 1):
            history.add_runs(run(spark, day))
            if n == 2 and i == 4:
                arrived = run(spark, order[0]).unionByName(run(spark, order[1]))
                assert rows(history.read()) == rows(scd.apply_snapshot_runs(base, arrived, "user_key", ["segment"], ["user_id", "user_name"]))
        assert rows(history.read()) == expected
    history.add_runs(run(spark, 2))
    assert rows(history.read()) == expected


def test_a_rejected_run_leaves_the_history(spark, base, tmp_path):
    history = late(spark, str(tmp_path), base, "late_rejected")
    history.add_runs(run(spark, 2))
    before = rows(history.read())
    early = run(spark, 1).selectExpr("timestamp'2026-01-01' as run_ts", "user_key", "user_id", "user_name", "segment")
    twice = run(spark, 3).unionByName(run(spark, 3).selectExpr("run_ts", "user_key", "user_id", "user_name", "'Lapsed' as segment"))
    for wrong in (early, twice):
        with pytest.raises(ValueError):
            history.add_runs(wrong)
    assert rows(history.read()) == before
