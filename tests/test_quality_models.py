import datetime as dt
from decimal import Decimal

from clickmart.operators.quality import Check, accepted_values, failure_counts, not_null, unique
from clickmart.plans import models

SCHEMA = "event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint"


def test_checks_on_small_values(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", "B", None, None]], "v string")
    assert [tuple(r) for r in unique(df, "v").collect()] == [("a", 3)]
    assert not_null(df, "v").count() == 2
    assert [tuple(r) for r in accepted_values(df, "v", ["a", "b"]).collect()] == [("B", 1)]
    report = failure_counts({"t": df}, [Check("t", "v", "unique"), Check("t", "v", "not_null"),
                                        Check("t", "v", "accepted_values", ("a", "b"))])
    got = {(r["check_type"], r["failures"], r["status"]) for r in report.collect()}
    assert got == {("unique", 1, "fail"), ("not_null", 2, "fail"), ("accepted_values", 1, "fail")}


def test_key_rules(spark):
    keys = [1, 2, 3, 4, 6, 12, 0, -2, None]
    raw = spark.createDataFrame([(None, k, k, None, None, None, None) for k in keys], SCHEMA)
    products = {r["product_key"]: r for r in models.dim_product(raw).collect()}
    users = {r["user_key"]: r for r in models.dim_user(raw).collect()}
    expected = {
        1: ("PROD-1", "Home", Decimal("10.0"), "New"),
        2: ("PROD-2", "Toys", Decimal("20.0"), "Active"),
        3: ("PROD-3", "Apparel", Decimal("30.0"), "Premium"),
        4: ("PROD-4", "Electronics", Decimal("40.0"), "Active"),
        6: ("PROD-6", "Apparel", Decimal("60.0"), "Premium"),
        12: ("PROD-12", "Electronics", Decimal("120.0"), "Premium"),
        0: ("PROD-0", "Electronics", Decimal("0.0"), "Premium"),
        -2: ("PROD--2", "Toys", Decimal("-20.0"), "Active"),
        None: (None, "Toys", None, "New"),
    }
    for k, (pid, cat, price, seg) in expected.items():
        p = products[k]
        assert (p["product_id"], p["category"], p["price"], users[k]["segment"]) == (pid, cat, price, seg)
        assert p["product_name"] == (None if k is None else f"Product {k}")
        assert users[k]["user_id"] == (None if k is None else f"USER-{k}")


def test_dates_in_utc(spark):
    cases = [
        (1704067199999, dt.datetime(2023, 12, 31, 23, 59, 59, 999000), 0, "Weekend"),
        (1704067200000, dt.datetime(2024, 1, 1, 0, 0, 0), 1, "Weekday"),
        (1704499199999, dt.datetime(2024, 1, 5, 23, 59, 59, 999000), 5, "Weekday"),
        (1704499200000, dt.datetime(2024, 1, 6, 0, 0, 0), 6, "Weekend"),
        (1709164800123, dt.datetime(2024, 2, 29, 0, 0, 0, 123000), 4, "Weekday"),
        (-1, dt.datetime(1969, 12, 31, 23, 59, 59, 999000), 3, "Weekday"),
        (None, None, None, "Weekday"),
    ]
    raw = spark.createDataFrame([(None, None, None, None, None, None, ms) for ms, *_ in cases], SCHEMA)
    staged = {r["event_timestamp"]: r for r in models.stage_events(raw).collect()}
    dates = {r["event_date"]: r for r in models.dim_date(models.stage_events(raw)).collect()}
    for ms, ts, dow, kind in cases:
        want = ts.replace(tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None) if ts else None
        row = staged[want]
        d = dates[row["event_date"]]
        assert (d["day_of_week"], d["day_type"]) == (dow, kind)


def test_fact_is_distinct_over_all_columns(spark):
    nan = float("nan")
    rows = [("a", 1, 1, "purchase", 1, 2.0, 10), ("a", 1, 1, "purchase", 1, 2.0, 10),
            ("a", 1, 1, "purchase", 1, 3.0, 10), (None, None, None, None, None, None, None),
            (None, None, None, None, None, None, None), ("n", 1, 1, "x", 1, nan, 5), ("n", 1, 1, "x", 1, nan, 5)]
    fact = models.fact_events(spark.createDataFrame(rows, SCHEMA))
    assert fact.count() == 4
    assert fact.columns == list(models.FACT_COLUMNS)


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    from clickmart.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second
