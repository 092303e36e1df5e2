import datetime as dt

from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.functions.events import ARRIVAL_ORDER
from clickmart.operators import history as scd
from clickmart.operators.dedup import first_per_key
from clickmart.plans import integrity, models

UTC = dt.timezone.utc
HIST = ("user_key int, user_id string, user_name string, segment string, scd_id string, "
        "updated_at timestamp, valid_from timestamp, valid_to timestamp")
FEED = "run_ts timestamp, user_key int, user_id string, user_name string, segment string"


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def history_rows(df):
    return sorted((tuple(r) for r in df.select(*jobs.HISTORY_COLUMNS).collect()), key=repr)


def crafted(spark):
    stored = spark.createDataFrame([
        (1, "USER-1", "User 1", "New", "x1", t(1), t(1), None),
        (2, "USER-2", "User 2", "Active", "x2a", t(1), t(1), t(2)),
        (2, "USER-2", "User 2", "Premium", "x2b", t(2), t(2), None),
        (3, "USER-3", "User 3", None, "x3", t(2), t(2), None),
    ], HIST)
    feed = spark.createDataFrame([
        (t(5), 1, "USER-1", "User 1", "New"),          # unchanged
        (t(5), 2, "USER-2", "Renamed", "Lapsed"),      # changed
        (t(5), 4, "USER-4", "User 4", "New"),          # new
        (t(5), 4, "USER-4", "User 4", "New"),          # exact repeat
        (t(6), 1, "USER-1", "Other name", "New"),      # only the name changes
        (t(6), 3, "USER-3", "User 3", "Active"),       # NULL to a value
        (t(6), 4, "USER-4", "User 4", "new"),          # case counts
        (t(7), 2, "USER-2", "User 2", "Premium"),      # back again after missing at t(6)
        (t(7), 3, "USER-3", "User 3", None),           # value to NULL
    ], FEED)
    return stored, feed


def test_one_pass_equals_runs_one_at_a_time(spark):
    stored, feed = crafted(spark)
    one_pass = scd.apply_snapshot_runs(stored, feed, "user_key", ["segment"], ["user_id", "user_name"])
    step = stored
    for run in (t(5), t(6), t(7)):
        snap = feed.where(F.col("run_ts") == F.lit(run)).drop("run_ts")
        step = scd.snapshot_at(step, snap, "user_key", ["segment"], ["user_id", "user_name"], run)
        step = spark.createDataFrame(step.collect(), HIST)
    assert history_rows(one_pass) == history_rows(step)
    rows = history_rows(one_pass)
    assert len(rows) == 4 + 6
    assert integrity.history_problems(one_pass).count() == 0
    open_for_1 = [r for r in rows if r[0] == 1 and r[7] is None]
    assert [r[3] for r in open_for_1] == ["New"] and open_for_1[0][2] == "User 1"


def test_rerun_of_last_run_changes_nothing(spark):
    stored, feed = crafted(spark)
    after = scd.apply_snapshot_runs(stored, feed, "user_key", ["segment"], ["user_id", "user_name"])
    after = spark.createDataFrame(after.collect(), HIST)
    last = feed.where(F.col("run_ts") == F.lit(t(7))).drop("run_ts")
    again = scd.snapshot_at(after, last, "user_key", ["segment"], ["user_id", "user_name"], t(7))
    assert history_rows(again) == history_rows(after)


def test_rejects_earlier_run_and_repeated_keys(spark):
    stored, feed = crafted(spark)
    early = feed.where(F.col("run_ts") == F.lit(t(5))).drop("run_ts")
    for bad_run, snap in ((dt.datetime(2026, 2, 1, tzinfo=UTC), early),
                          (t(8), early.unionByName(early.withColumn("segment", F.lit("X"))))):
        try:
            scd.snapshot_at(stored, snap, "user_key", ["segment"], ["user_id", "user_name"], bad_run).collect()
        except ValueError:
            continue
        raise AssertionError("the run was accepted")


def test_change_set_classes(spark):
    stored, feed = crafted(spark)
    snap = feed.where(F.col("run_ts") == F.lit(t(5))).drop("run_ts").distinct()
    got = {r["user_key"]: r["change"] for r in scd.change_set(stored, snap, "user_key", ["segment"]).collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "missing", 4: "new"}


def test_integrity_finds_each_problem(spark):
    rows = [
        (1, "a", "b", "s", "k1", t(1), t(1), t(2)),          # no open version
        (2, "a", "b", "s", "k2", t(1), t(1), None),
        (2, "a", "b", "s", "k3", t(2), t(2), None),          # two open, overlapping
        (3, "a", "b", "s", "k4", t(3), t(3), t(3)),          # empty interval
        (3, "a", "b", "s", "k5", t(3), t(3), None),
        (4, "a", "b", "s", "k6", t(1), t(1), t(3)),
        (4, "a", "b", "s", "k7", t(2), t(2), None),          # overlaps the one before
        (5, "a", "b", "s", "k8", t(1), t(1), t(2)),
        (5, "a", "b", "s", "k8", t(2), t(2), None),          # repeated version id
    ]
    got = {(r["user_key"], r["problem"]): r["rows"] for r in
           integrity.history_problems(spark.createDataFrame(rows, HIST)).collect()}
    assert got == {(1, "no_open"): 1, (2, "multiple_open"): 2, (2, "overlap"): 2, (3, "empty_interval"): 1,
                   (4, "overlap"): 2, (5, "duplicate_scd_id"): 2}


def test_feed_history_is_clean(spark, data_dir):
    history = jobs.feed_history(spark, f"{data_dir}/sf0.01")
    assert integrity.history_problems(history).count() == 0
    one_open = history.where(F.col("valid_to").isNull()).groupBy("user_key").count()
    assert one_open.where(F.col("count") != 1).count() == 0


def test_hourly_history_equals_replaying_each_hour(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first, last = dt.datetime(2026, 3, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    fast = jobs.hourly_user_history_runs_job(spark, folder, first_run=first, last_run=last)

    rows = jobs.decoded(spark, folder, keep=ARRIVAL_ORDER)
    history = scd.empty_history(spark, "user_key int", [("user_id", "string"), ("user_name", "string"),
                                                       ("segment", "string")])
    run = first
    while run <= last:
        arrived = rows.where(F.col("broker_ts") < F.lit(run))
        raw = first_per_key(arrived, ["event_id"], ARRIVAL_ORDER, columns=["event_id", "user_key"])
        history = scd.snapshot_at(history, models.dim_user(raw), "user_key", ["segment"],
                                  ["user_id", "user_name"], run)
        history = spark.createDataFrame(history.collect(), HIST)
        run += dt.timedelta(hours=1)
    assert history_rows(fast) == history_rows(history)
    assert fast.count() > 0


def test_several_open_versions_of_a_user(spark):
    stored = spark.createDataFrame([
        (1, "USER-1", "User 1", "New", "old", t(1), t(1), None),
        (1, "USER-1", "User 1", "Active", "late", t(2), t(2), None),
    ], HIST)
    feed = spark.createDataFrame([(t(5), 1, "USER-1", "User 1", "Active")], FEED)
    changes = scd.change_set(stored, feed.drop("run_ts"), "user_key", ["segment"]).collect()
    assert [(r.user_key, r.change, r.old_segment) for r in changes] == [(1, "unchanged", "Active")]
    after = scd.apply_snapshot_runs(stored, feed, "user_key", ["segment"], ["user_id", "user_name"])
    ends = {r.scd_id: r.closed for r in after.select("scd_id", (F.col("valid_to") == F.lit(t(5))).alias("closed")).collect()}
    assert ends == {"old": True, "late": None}


def test_refresh_reports_all_checks_although_ids_repeat(spark, data_dir):
    report = jobs.refresh_warehouse_cleaned_job(spark, f"{data_dir}/odd").collect()
    assert len(report) == 11 and all(r.status != "skipped" for r in report)


def test_weeks_and_months_merge_stored_sketches(spark):
    from clickmart.plans import analytics

    days = [("2026-03-30", 1), ("2026-03-31", 1), ("2026-04-01", 2), ("2026-04-01", 2), ("2026-04-06", 1), (None, 3), ("2026-04-07", None)]
    fact = spark.createDataFrame(days, "day string, user_key int").select(F.to_date("day").alias("date_key"), "user_key")
    rows = analytics.sketch_rollup(analytics.daily_user_sketches(fact)).collect()
    assert sorted((r.period, str(r.period_start), r.days, round(r.active_users)) for r in rows) == [
        ("month", "2026-03-01", 2, 1), ("month", "2026-04-01", 2, 2), ("week", "2026-03-30", 3, 2), ("week", "2026-04-06", 1, 1)]


def test_absurd_event_time_is_no_time(spark):
    from clickmart.functions.calendar import millis_to_timestamp

    rows = spark.createDataFrame([(2**63 - 1,), (-2**63,), (0,), (None,)], "ms long")
    assert rows.select(millis_to_timestamp(F.col("ms")).isNull().alias("x")).where("x").count() == 3
