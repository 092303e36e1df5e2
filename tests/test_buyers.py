"""Products bought together and buyer scores over hand-written purchases."""

import datetime as dt

from pyspark.sql import functions as F

from clickmart.operators.scores import with_scores
from clickmart.plans import analytics, models

ITEMS = "user_key int, date_key date, product_key int"


def test_products_of_a_basket(spark, monkeypatch):
    day = [dt.date(2026, 3, n) for n in range(1, 9)]
    bought = {(1, day[0]): [1, 2, 3, 2], (1, day[1]): [1, 2], (2, day[0]): [1, 4], (3, day[0]): [1], (None, day[0]): [1, 9], (4, None): [1, 9]}
    rows = [(user, date, p) for (user, date), products in bought.items() for p in [*products, None]]
    for at_once in (1000, 1):
        # Cells of one product deal even these baskets over several groups.
        monkeypatch.setattr(analytics, "PRODUCTS_AT_ONCE", at_once)
        found = analytics.products_bought_together(spark.createDataFrame(rows, ITEMS), k=2).collect()
        assert sorted((r.product_key, r["rank"], r.other_product_key, r.baskets, r.share) for r in found) == [
            (1, 1, 2, 2, 0.5), (1, 2, 3, 1, 0.25), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0), (4, 1, 1, 1, 1.0)]


def test_scores_equal_counting_lower_values(spark):
    values = [None, None, 3.5, -1.0, 3.5, 3.5, 3.5, 3.5, 7.0, 8.0, 1e300, 0.0, 2.0] * 7 + [5.0]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(5)
    low = float("-inf")
    for r in with_scores(rows, {"score": "v"}, 4).collect():
        lower = sum((low if x is None else x) < (low if r.v is None else r.v) for x in values)
        assert r.score == 1 + 4 * lower // len(values)
    assert with_scores(rows.where("id < 0"), {"score": "v"}).count() == 0


def test_a_buyer_without_a_time_or_amount_scores_lowest(spark):
    rows = [("a", 1, 1, "purchase", 1, 5.0, 10**12), ("b", 2, 1, "purchase", 1, float("nan"), None), ("c", 3, 1, "page_view", 0, 9.0, 1),
            ("d", 1, 1, "purchase", 1, None, 2**62 // 1000)]
    raw = spark.createDataFrame(rows, "event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint")
    found = analytics.customer_rfm_scores(models.fact_events(raw)).withColumn("last_purchase", F.unix_millis("last_purchase"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2**62 // 1000, 2, 5.0, 3, 3, 3), (2, None, 1, 0.0, 1, 1, 1)]


def test_times_too_large_to_be_one_leave_equal_fact_rows(spark):
    rows = [("a", 1, 1, "purchase", 1, 5.0, 2**63 - n) for n in (1, 2)]
    raw = spark.createDataFrame(rows, "event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint")
    assert [r.event_ts for r in models.fact_events(raw).collect()] == [None]
