"""Reports over the event fact.

Every report aggregates before it joins or ranks: grouped aggregations combine map-side,
so a heavy user or product costs one partial row per task instead of one task holding
the whole group. Distinct counts are taken as a distinct over (group, user) followed by a
plain count, which Spark also combines map-side, rather than as several
``count(DISTINCT ...)`` that expand every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import calendar
from clickmart.functions.events import EVENT_TYPES
from clickmart.operators.intervals import interval_join
from clickmart.operators.scores import with_scores
from clickmart.session import new_work_dir

# Products of one basket that are paired in one join group.
PRODUCTS_AT_ONCE = 1000


def _is(col: str, value: str):
    return F.col(col) == F.lit(value)


def _valid_amount():
    return F.col("amount").isNotNull() & ~F.isnan("amount")


def _purchase_amount():
    """The amount of a purchase row, NULL for other rows and for NULL or NaN amounts."""
    return F.when(_is("event_type", "purchase") & _valid_amount(), F.col("amount"))


def daily_event_counts(fact: DataFrame) -> DataFrame:
    """Events and units per (date, event type), with the date's day type."""
    counts = fact.groupBy("date_key", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )
    return counts.select("date_key", "event_type", "events", "quantity",
                         calendar.day_type(F.col("date_key")).alias("day_type"))


def daily_revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases, units and revenue per (date, product category).

    Purchases are first summed per (date, product); only that small table is joined to
    the product dimension (NULL key matched null-safely), then rolled up to categories.
    """
    per_product = (
        fact.where(_is("event_type", "purchase") & F.col("date_key").isNotNull())
        .groupBy("date_key", "product_key")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("quantity").alias("units"),
            F.sum(F.when(_valid_amount(), F.col("amount"))).alias("revenue"),
        )
    )
    dims = products.select(F.col("product_key").alias("_pk"), "category")
    joined = per_product.join(dims, per_product["product_key"].eqNullSafe(dims["_pk"]), "left")
    return joined.groupBy("date_key", "category").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct users with any event, and distinct buyers, per date.

    One row per (date, user) first (a NULL user kept as its own row so that a date whose
    rows all lack a user still appears), then a count of the non-NULL users per date.
    """
    per_user = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key", "user_key")
        .agg(F.max(_is("event_type", "purchase").cast("int")).alias("bought"))
    )
    return per_user.groupBy("date_key").agg(
        F.count("user_key").alias("active_users"),
        F.count(F.when(F.col("user_key").isNotNull() & (F.col("bought") == 1), 1)).alias("buyers"),
    )


def approx_daily_active_users(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per date.

    One mergeable DataSketches HLL sketch per date; with ``lg_config_k`` = 14 the
    relative standard error is about 0.8%. Sketches combine map-side, and a stored
    sketch per day can later be merged into weekly or monthly counts.
    """
    return (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_key", lg_config_k)).cast("bigint").alias("active_users"))
    )


def product_funnel(fact: DataFrame) -> DataFrame:
    """Viewers, cart adders and buyers per product, and view-to-buy conversion.

    A NULL user stays in the distinct step so that a product whose rows all lack a user
    still gets its row, with zero counts.
    """
    steps = (
        fact.where(F.col("product_key").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))
        .select("product_key", "event_type", "user_key")
        .distinct()
    )
    has_user = F.col("user_key").isNotNull()
    out = steps.groupBy("product_key").agg(
        F.count(F.when(has_user & _is("event_type", "page_view"), 1)).alias("viewers"),
        F.count(F.when(has_user & _is("event_type", "add_to_cart"), 1)).alias("carters"),
        F.count(F.when(has_user & _is("event_type", "purchase"), 1)).alias("buyers"),
    )
    return out.withColumn(
        "view_to_buy",
        F.when(F.col("viewers") > 0, F.col("buyers").cast("double") / F.col("viewers")),
    )


def events_with_segment(fact: DataFrame, history: DataFrame, extra=()) -> DataFrame:
    """Each fact row with the segment version of its user valid at the event time."""
    events = fact.where(F.col("user_key").isNotNull() & F.col("event_ts").isNotNull()).select(
        "event_id", "user_key", "event_ts", *extra
    )
    return interval_join(events, history, "user_key", "event_ts", ["segment", "scd_id"])


def funnel_by_segment(attributed: DataFrame) -> DataFrame:
    """Distinct viewers, cart adders and buyers per segment held at event time."""
    steps = (
        attributed.where(F.col("event_type").isin(*EVENT_TYPES))
        .select("segment", "event_type", "user_key")
        .distinct()
    )
    return steps.groupBy("segment").agg(
        F.count(F.when(_is("event_type", "page_view"), 1)).cast("bigint").alias("viewers"),
        F.count(F.when(_is("event_type", "add_to_cart"), 1)).cast("bigint").alias("carters"),
        F.count(F.when(_is("event_type", "purchase"), 1)).cast("bigint").alias("buyers"),
    )


def top_products_by_revenue_daily(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest purchase revenue per date.

    Ties go to the lower product key. Revenue is summed per (date, product) first, so the
    ranking window only sees one row per product and date.
    """
    revenue = (
        fact.where(_is("event_type", "purchase") & F.col("date_key").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("date_key", "product_key")
        .agg(F.sum(F.when(_valid_amount(), F.col("amount"))).alias("revenue"))
    )
    w = Window.partitionBy("date_key").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("date_key", "rank", "product_key", "revenue")


def weekday_weekend_mix(fact: DataFrame) -> DataFrame:
    """Events per (day type, event type) and their share of the day type's events."""
    counts = (
        fact.where(F.col("date_key").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))
        .groupBy(calendar.day_type(F.col("date_key")).alias("day_type"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy("day_type"))
    return counts.select("day_type", "event_type", "events", (F.col("events") / total).alias("share"))


def user_activity_summary(fact: DataFrame) -> DataFrame:
    """First and last event, event and purchase counts and spend per user."""
    return (
        fact.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(_is("event_type", "purchase"), 1)).alias("purchases"),
            F.coalesce(F.sum(_purchase_amount()), F.lit(0.0)).alias("spend"),
        )
    )


def new_users_by_date(fact: DataFrame) -> DataFrame:
    """Users per date on which they were first seen."""
    first_seen = (
        fact.where(F.col("user_key").isNotNull() & F.col("date_key").isNotNull())
        .groupBy("user_key")
        .agg(F.min("date_key").alias("date_key"))
    )
    return first_seen.groupBy("date_key").agg(F.count(F.lit(1)).alias("new_users"))


def approx_purchase_amount_quantiles(fact: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of purchase amounts per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per category; its rank error
    is at most n / ``accuracy``.
    """
    purchases = fact.where(_is("event_type", "purchase") & _valid_amount()).select("product_key", "amount")
    dims = products.select(F.col("product_key").alias("_pk"), "category")
    joined = purchases.join(dims, purchases["product_key"].eqNullSafe(dims["_pk"]), "left")
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q")).select(
        "category", "purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def cart_without_purchase(fact: DataFrame) -> DataFrame:
    """(user, product, date) with an add to cart and no purchase of that product that day."""
    return (
        fact.where(F.col("user_key").isNotNull() & F.col("product_key").isNotNull() & F.col("date_key").isNotNull()
                   & F.col("event_type").isin("add_to_cart", "purchase"))
        .groupBy("user_key", "product_key", "date_key")
        .agg(
            F.count(F.when(_is("event_type", "add_to_cart"), 1)).alias("carts"),
            F.count(F.when(_is("event_type", "purchase"), 1)).alias("_bought"),
            F.coalesce(F.sum(F.when(_is("event_type", "add_to_cart"), F.col("quantity"))), F.lit(0))
            .cast("bigint").alias("units"),
        )
        .where((F.col("carts") > 0) & (F.col("_bought") == 0))
        .select("user_key", "product_key", "date_key", "carts", "units")
    )


def daily_user_sketches(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct users per date."""
    known = fact.where(F.col("user_key").isNotNull() & F.col("date_key").isNotNull())
    return known.groupBy("date_key").agg(F.hll_sketch_agg("user_key", lg_config_k).alias("users"))


def sketch_rollup(daily: DataFrame) -> DataFrame:
    """Approximate active users per week (from Monday) and calendar month, from daily sketches."""
    periods = F.explode(F.array(*[F.struct(
        F.lit(p).alias("period"), F.trunc("date_key", p).alias("period_start")) for p in ("week", "month")]))
    merged = daily.select("date_key", "users", periods.alias("p")).groupBy("p.period", "p.period_start").agg(
        F.countDistinct("date_key").alias("days"), F.hll_union_agg("users").alias("users"))
    return merged.select("period", "period_start", "days",
                         F.hll_sketch_estimate("users").cast("double").alias("active_users"))


def session_parts(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Events summed per user, product and time slot as long as the gap between visits.

    Those of a slot always belong to one visit. Parts of different events add up, so they can be
    stored as events arrive; see :func:`sessions_of_parts`.
    """
    time, gap = F.unix_micros("event_ts"), gap_minutes * 60_000_000
    events = fact.where(F.col("user_key").isNotNull() & F.col("event_ts").isNotNull())
    return events.groupBy("user_key", (time - F.pmod(time, F.lit(gap))).alias("slot"), "product_key").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(_is("event_type", "purchase"), F.lit(False))).alias("purchases"),
        F.sum(_purchase_amount()).alias("spend"))


def sessions_of_parts(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The visits that :func:`session_parts` make up.

    Only slots are put in order: a busy user has no more of them than the time covered, however
    many events.
    """
    slots = parts.groupBy("user_key", "slot").agg(F.min("first").alias("slot_first"), F.max("last").alias("slot_last"))
    order = Window.partitionBy("user_key").orderBy("slot")
    pause = F.unix_micros("slot_first") - F.unix_micros(F.lag("slot_last").over(order))
    starts = slots.withColumn("start", F.when(F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)), F.col("slot_first")))
    starts = starts.select("user_key", "slot", F.max("start").over(order).alias("session_start"))
    sums = [F.sum(c).alias(c) for c in ("events", "purchases", "spend")]
    per_product = parts.join(starts, ["user_key", "slot"]).groupBy("user_key", "session_start", "product_key").agg(
        F.max("last").alias("last"), *sums)
    sessions = per_product.groupBy("user_key", "session_start").agg(
        F.max("last").alias("session_end"), F.count("product_key").alias("products"), *sums)
    return sessions.select("user_key", "session_start", "session_end", "events", "products", "purchases",
                           F.coalesce("spend", F.lit(0.0)).alias("spend"))


def user_sessions(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits; one ends when more than ``gap_minutes`` pass without an event."""
    return sessions_of_parts(session_parts(fact, gap_minutes), gap_minutes)


def weekly_cohort_retention(fact: DataFrame) -> DataFrame:
    """How many of the users first seen in a week are active in each later week."""
    week = F.date_sub("date_key", F.weekday("date_key"))
    active = fact.where(F.col("user_key").isNotNull() & F.col("date_key").isNotNull())
    active = active.select("user_key", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_key"))
    counts = active.select(cohort.alias("cohort_week"), "week").groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_users"))
    # In its first week all of a cohort is active.
    users = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "active_users",
        users.alias("cohort_users"), (F.col("active_users") / users).alias("retention"))


def products_bought_together(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its baskets hold, ties to the lower key.

    ``purchases`` holds user_key, product_key and date_key; a basket is what one user bought on
    one date. A basket of many products is dealt into cells of a square, so that its pairs are
    formed by many tasks: each product meets the others of its row and of its column.
    """
    basket = ["user_key", "date_key"]
    items = purchases.select(*basket, "product_key").dropna().distinct()
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    items_in_pairs = items.join(sizes, basket)
    side = F.ceil(F.col("size") / PRODUCTS_AT_ONCE).cast("int")
    own = F.pmod(F.xxhash64("product_key"), side).cast("int")
    dealt = items_in_pairs.select(*basket, "product_key", own.alias("own"), F.explode(F.sequence(F.lit(0), side - 1)).alias("other"))
    left = dealt.select(*basket, F.col("own").alias("row"), F.col("other").alias("column"), F.col("product_key").alias("a"))
    right = dealt.select(*basket, F.col("other").alias("row"), F.col("own").alias("column"), F.col("product_key").alias("b"))
    pairs = left.join(right, [*basket, "row", "column"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))

    both = F.explode(F.array(F.struct(F.col("a").alias("product_key"), F.col("b").alias("other_product_key")),
                             F.struct(F.col("b").alias("product_key"), F.col("a").alias("other_product_key"))))
    pairs = pairs.select(both.alias("pair"), "baskets").select("pair.*", "baskets")
    order = Window.partitionBy("product_key").orderBy(F.desc("baskets"), "other_product_key")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    of_product = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("all_baskets"))
    share = (F.col("baskets") / F.col("all_baskets")).alias("share")
    return top.join(of_product, "product_key").select("product_key", "rank", "other_product_key", "baskets", share)


def customer_rfm_scores(fact: DataFrame) -> DataFrame:
    """Each buyer's last purchase, purchases and spend, with a score from 1 to 5 for each.

    Spend is rounded to cents, so that buyers who spent the same score the same whatever the
    order in which their amounts were added.
    """
    spend = F.round(F.coalesce(F.sum(_purchase_amount()), F.lit(0.0)), 2)
    buyers = fact.where(_is("event_type", "purchase") & F.col("user_key").isNotNull()).groupBy("user_key").agg(
        F.max("event_ts").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), spend.alias("spend"))
    path = f"{new_work_dir(fact.sparkSession, 'buyers')}/buyers"
    buyers.write.parquet(path)
    buyers = fact.sparkSession.read.parquet(path).withColumn("last_micros", F.unix_micros("last_purchase"))
    scores = {"recency": "last_micros", "frequency": "purchases", "monetary": "spend"}
    return with_scores(buyers, scores).drop("last_micros")


def purchase_journeys(fact: DataFrame) -> DataFrame:
    """For each time a user bought a product: their views and carts of it since the time before.

    Every view or cart leads to the next purchase at or after it, which one pass from the latest
    event back finds.
    """
    events = fact.where(F.col("event_type").isin(*EVENT_TYPES)).dropna(subset=["user_key", "product_key", "event_ts"])
    instants = events.groupBy("user_key", "product_key", "event_ts").agg(
        *[F.count_if(_is("event_type", t)).alias(t) for t in EVENT_TYPES])
    onward = Window.partitionBy("user_key", "product_key").orderBy(F.desc("event_ts"))
    bought = F.last(F.when(F.col("purchase") > 0, F.col("event_ts")), ignorenulls=True).over(onward)
    led = instants.withColumn("purchased_at", bought).where("purchased_at is not null")
    started = F.min(F.when((F.col("page_view") > 0) | (F.col("add_to_cart") > 0), F.col("event_ts")))
    journeys = led.groupBy("user_key", "product_key", "purchased_at").agg(
        started.alias("started_at"), F.sum("page_view").alias("views"), F.sum("add_to_cart").alias("carts"))
    return journeys.withColumn("seconds", (F.unix_millis("purchased_at") - F.unix_millis("started_at")) / 1000)
