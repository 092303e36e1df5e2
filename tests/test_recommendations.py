"""Recommendations against the most popular products, for made-up users with tastes."""

import numpy as np
import pytest

from clickmart.plans.recommendations import recommend

RANDOM = np.random.default_rng(2)
SCHEMA = "user_key int, product_key int, event_type string"


@pytest.fixture(scope="module")
def purchases():
    """Made-up purchases: 120 users who each like one of four groups of 15 products; the last two of each are held out."""
    return {u: [int(p) * 4 + u % 4 for p in RANDOM.permutation(15)[:9]] for u in range(120)}


def test_recommendations_beat_popular_products(spark, purchases):
    rows = [(u, p, kind) for u, bought in purchases.items() for p in bought[:-2] for kind in ("page_view", "purchase")]
    rows += [(0, p, "purchase") for p in range(60) if p not in purchases[0][-2:]]
    rows += [(None, 1, "purchase"), (1, None, "purchase"), (500, 3, "page_view"), (501, 3, "other"), (1, purchases[1][0], "purchase")]
    found = {}
    for r in recommend(spark.createDataFrame(rows, SCHEMA), k=8).orderBy("user_key", "rank").collect():
        found.setdefault(r.user_key, []).append(r.product_key)
    bought = {(u, p) for u, p, kind in rows if kind == "purchase"}
    assert not any((u, p) in bought for u, products in found.items() for p in products)
    # User 0 has bought all but two products.
    assert sorted(found[0]) == sorted(purchases[0][-2:])
    assert set(found) == {*purchases, 500} and all(len(found[u]) == len(set(found[u])) == 8 for u in found if u)

    count = {p: sum((u, p) in bought for u in purchases) for p in range(60)}
    popular = {u: sorted((p for p in count if (u, p) not in bought), key=lambda p: -count[p])[:8] for u in purchases}
    hits = lambda lists: sum(p in lists[u] for u in purchases for p in purchases[u][-2:])
    assert hits(found) > 2 * hits(popular)


def test_no_events_give_no_recommendations(spark):
    assert recommend(spark.createDataFrame([], SCHEMA)).count() == 0
