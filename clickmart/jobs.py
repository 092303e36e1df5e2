"""One function per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``:
``event_messages`` (the topic as read), ``landed_events`` (the stored raw table),
``user_segments`` (the segment feed) and ``segment_history`` (the stored history).
Jobs that write (history versions, published marts) write below a new folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions import keys as key_rules
from clickmart.functions.events import ARRIVAL_ORDER, EVENT_COLUMNS, EVENT_TYPES, POSITION_COLUMNS, decode_messages
from clickmart.functions.history import version_id
from clickmart.operators import history as scd
from clickmart.operators import quality
from clickmart.operators.dedup import first_per_key
from clickmart.operators.insert import new_rows
from clickmart.plans import analytics, integrity, models, topic, warehouse
from clickmart.plans.field_profile import field_profile
from clickmart.plans.late_runs import LateRunHistory
from clickmart.plans.recommendations import recommend
from clickmart.session import configure, new_work_dir
from clickmart.sources import catalog
from clickmart.sources.clustered import write_clustered
from clickmart.sources.tables import ParquetEventTable, read_messages, read_raw_events
from clickmart.sources.topic import publish_to_files, read_published_messages

UTC = dt.timezone.utc
HISTORY_RUN = dt.datetime(2026, 3, 30, 0, 0, tzinfo=UTC)
FEED_RUN = dt.datetime(2026, 3, 5, 2, 0, tzinfo=UTC)
AS_OF_INSTANT = dt.datetime(2026, 3, 17, 12, 0, tzinfo=UTC)
FIRST_HOURLY_RUN = dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC)
LAST_HOURLY_RUN = dt.datetime(2026, 3, 30, 0, 0, tzinfo=UTC)
HISTORY_COLUMNS = ("user_key", "user_id", "user_name", "segment", "scd_id", "updated_at", "valid_from", "valid_to")


# ----------------------------------------------------------------------------- inputs

def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_raw_events(spark, f"{tables_dir}/landed_events.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, f"{tables_dir}/event_messages.parquet")


def decoded(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return decode_messages(messages(spark, tables_dir), keep=keep)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fact_events(raw_events(spark, tables_dir))


def segment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir}/user_segments.parquet")


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir}/segment_history.parquet").select(*HISTORY_COLUMNS)


# ----------------------------------------------------------------------------- topic

def decode_messages_job(spark, tables_dir):
    """Every topic message decoded into the seven event fields, malformed ones included."""
    return decoded(spark, tables_dir)


def decode_messages_with_position_job(spark, tables_dir):
    """Decoded messages with their topic, partition, offset and broker time."""
    return decoded(spark, tables_dir, keep=POSITION_COLUMNS)


def first_messages(spark, tables_dir) -> DataFrame:
    rows = decoded(spark, tables_dir, keep=ARRIVAL_ORDER)
    return first_per_key(rows, ["event_id"], ARRIVAL_ORDER, columns=EVENT_COLUMNS)


def first_per_key_job(spark, tables_dir):
    """First decoded message per event id in arrival order; NULL-id rows all kept."""
    return first_messages(spark, tables_dir)


def new_rows_against_stored_job(spark, tables_dir):
    """First-per-key topic rows whose event id is not stored yet (NULL ids always new)."""
    stored = raw_events(spark, tables_dir).select("event_id").where(F.col("event_id").isNotNull())
    return new_rows(first_messages(spark, tables_dir), stored, "event_id")


def check_unique_topic_ids_job(spark, tables_dir):
    """Event ids delivered in more than one message, with the message count."""
    return topic.check_unique_ids(decoded(spark, tables_dir))


def duplicate_event_report_job(spark, tables_dir):
    """Per redelivered id: messages, distinct contents, partitions and first position."""
    return topic.duplicate_event_report(decoded(spark, tables_dir, keep=ARRIVAL_ORDER))


def payload_error_profile_job(spark, tables_dir):
    """Messages and bytes per partition and decode outcome."""
    return topic.payload_error_profile(decoded(spark, tables_dir, keep=("kafka_partition", "value")))


def topic_field_profile_job(spark, tables_dir):
    """Every field and value type in the topic's payloads, with how often and when it was seen."""
    return field_profile(messages(spark, tables_dir))


def late_arrivals_by_date_job(spark, tables_dir):
    """Messages whose event date precedes their arrival date."""
    return topic.late_arrivals_by_date(decoded(spark, tables_dir, keep=("broker_ts",)))


def ensure_raw_table_job(spark, tables_dir):
    """Create the raw table from the decoded topic's schema if absent; describe it."""
    batch = decoded(spark, tables_dir)
    table = ParquetEventTable(spark, f"{new_work_dir(spark, 'ensure-raw')}/raw_events")
    if not batch.isEmpty():
        catalog.ensure_namespace(spark, "raw", table.path.rsplit("/", 1)[0])
        table.ensure(batch)
    schema = spark.read.parquet(table.path).schema if table.exists() else T.StructType([])
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def publish_events_to_topic_job(spark, tables_dir):
    """Publish raw rows as unkeyed JSON messages (files offline), read back and decode."""
    from clickmart.functions.events import encode_events

    raw = raw_events(spark, tables_dir)
    payloads = encode_events(raw).select(F.lit("storefront.events").alias("topic"), F.col("payload").alias("value"))
    path = f"{new_work_dir(spark, 'publish')}/topic"
    published = publish_to_files(payloads, path)
    messages = read_published_messages(spark, path)
    if messages.count() != published:
        raise RuntimeError(f"{published} messages were published, but {messages.count()} can be read")
    return decode_messages(messages)


def hourly_user_history_runs_job(spark, tables_dir, first_run=FIRST_HOURLY_RUN, last_run=LAST_HOURLY_RUN):
    """User history after hourly runs that each ingest what has arrived, then snapshot.

    A run at hour ``h`` ingests every message with ``broker_ts < h`` into an initially
    empty raw table, insert-if-absent, then applies the current user dimension. The
    messages a run ingests are exactly the first message per id among those arrived, so
    across all runs the raw table grows by the global first-per-key rows in arrival
    order. User attributes are a function of the key, so no version ever changes and the
    history holds one open version per key, written by the first run at which the key
    was present. That run is computed for every key in one grouped pass instead of
    replaying each hour.
    """
    rows = decoded(spark, tables_dir, keep=ARRIVAL_ORDER)
    ingested = first_per_key(rows, ["event_id"], ARRIVAL_ORDER, columns=["event_id", "user_key", "broker_ts"])
    run = F.date_trunc("hour", F.col("broker_ts")) + F.expr("INTERVAL 1 HOUR")
    first = F.lit(first_run).cast("timestamp")
    last = F.lit(last_run).cast("timestamp")
    runs = ingested.select("user_key", F.greatest(run, first).alias("run_h")).where(F.col("run_h") <= last)
    first_presence = runs.groupBy("user_key").agg(F.min("run_h").alias("run_h"))
    k = F.col("user_key")
    return first_presence.select(
        k,
        key_rules.label(key_rules.USER_ID_PREFIX, k).alias("user_id"),
        key_rules.label(key_rules.USER_NAME_PREFIX, k).alias("user_name"),
        key_rules.user_segment(k).alias("segment"),
        version_id(k, F.col("run_h")).alias("scd_id"),
        F.col("run_h").alias("updated_at"),
        F.col("run_h").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


# ----------------------------------------------------------------------------- raw table and marts

def scan_raw_table_job(spark, tables_dir):
    """Every stored raw row with its declared schema."""
    return raw_events(spark, tables_dir)


def stage_events_job(spark, tables_dir):
    """Staging view: six fields plus the event time as a timestamp and a UTC date."""
    return models.stage_events(raw_events(spark, tables_dir))


def fact_events_job(spark, tables_dir):
    """Distinct staged rows over all eight columns."""
    return fact(spark, tables_dir)


def fact_clustered_files_job(spark, tables_dir):
    """Store the fact by user and date; every row with the file that holds it."""
    path = f"{new_work_dir(spark, 'clustered-fact')}/fact"
    write_clustered(fact(spark, tables_dir), path)
    return spark.read.parquet(f"{path}/rows").select(*models.FACT_COLUMNS, F.col("_metadata.file_path").alias("file"))


def dim_product_job(spark, tables_dir):
    """One row per observed product key with derived attributes."""
    return models.dim_product(raw_events(spark, tables_dir))


def dim_date_job(spark, tables_dir):
    """One row per observed UTC event date with calendar parts."""
    return models.dim_date(models.stage_events(raw_events(spark, tables_dir)))


def dim_user_job(spark, tables_dir):
    """One row per observed user key with derived attributes."""
    return models.dim_user(raw_events(spark, tables_dir))


def encode_events_job(spark, tables_dir):
    """One UTF-8 JSON payload per raw row."""
    from clickmart.functions.events import encode_events

    return encode_events(raw_events(spark, tables_dir))


def encode_decode_roundtrip_job(spark, tables_dir):
    """Raw rows that do not survive encode then decode (none when both are right)."""
    return topic.roundtrip_failures(raw_events(spark, tables_dir))


def check_not_null_raw_ids_job(spark, tables_dir):
    """Raw rows whose event id is NULL."""
    return quality.not_null(raw_events(spark, tables_dir), "event_id")


def check_accepted_event_types_job(spark, tables_dir):
    """Raw event types outside the accepted three, with their row counts."""
    return quality.accepted_values(raw_events(spark, tables_dir), "event_type", EVENT_TYPES)


def check_report_ungated_job(spark, tables_dir):
    """All eleven checks without the gate."""
    return warehouse.check_report(raw_events(spark, tables_dir))


# ----------------------------------------------------------------------------- analytics

def daily_event_counts_job(spark, tables_dir):
    return analytics.daily_event_counts(fact(spark, tables_dir))


def daily_revenue_by_category_job(spark, tables_dir):
    f = fact(spark, tables_dir)
    return analytics.daily_revenue_by_category(f, models.dim_product(f))


def daily_active_users_job(spark, tables_dir):
    return analytics.daily_active_users(fact(spark, tables_dir))


def approx_daily_active_users_job(spark, tables_dir):
    return analytics.approx_daily_active_users(dated_users(spark, tables_dir))


def dated_users(spark, tables_dir) -> DataFrame:
    """(date_key, user_key) of every staged event; sketches don't mind repeats."""
    staged = models.stage_events(raw_events(spark, tables_dir))
    return staged.select(F.col("event_date").alias("date_key"), "user_key")


def daily_sketch_rollup_job(spark, tables_dir):
    """Store one sketch of distinct users per date; merge them into weeks and months."""
    path = f"{new_work_dir(spark, 'user-sketches')}/daily"
    analytics.daily_user_sketches(dated_users(spark, tables_dir)).write.parquet(path)
    return analytics.sketch_rollup(spark.read.parquet(path))


def product_funnel_job(spark, tables_dir):
    return analytics.product_funnel(fact(spark, tables_dir))


def top_products_by_revenue_daily_job(spark, tables_dir):
    return analytics.top_products_by_revenue_daily(fact(spark, tables_dir))


def weekday_weekend_mix_job(spark, tables_dir):
    return analytics.weekday_weekend_mix(fact(spark, tables_dir))


def user_activity_summary_job(spark, tables_dir):
    return analytics.user_activity_summary(fact(spark, tables_dir))


def new_users_by_date_job(spark, tables_dir):
    return analytics.new_users_by_date(fact(spark, tables_dir))


def approx_purchase_amount_quantiles_job(spark, tables_dir):
    f = fact(spark, tables_dir)
    return analytics.approx_purchase_amount_quantiles(f, models.dim_product(f))


def user_sessions_job(spark, tables_dir):
    return analytics.user_sessions(fact(spark, tables_dir))


def weekly_cohort_retention_job(spark, tables_dir):
    return analytics.weekly_cohort_retention(fact(spark, tables_dir))


def products_bought_together_job(spark, tables_dir):
    # Baskets are sets, so repeated rows need not be removed first.
    staged = models.stage_events(raw_events(spark, tables_dir)).withColumnRenamed("event_date", "date_key")
    return analytics.products_bought_together(staged.where("event_type = 'purchase'"))


def customer_rfm_scores_job(spark, tables_dir):
    return analytics.customer_rfm_scores(fact(spark, tables_dir))


def product_recommendations_job(spark, tables_dir):
    """Up to ten products for each user that they haven't bought."""
    return recommend(fact(spark, tables_dir))


def purchase_journeys_job(spark, tables_dir):
    return analytics.purchase_journeys(fact(spark, tables_dir))


def cart_without_purchase_job(spark, tables_dir):
    return analytics.cart_without_purchase(fact(spark, tables_dir))


# ----------------------------------------------------------------------------- history

def user_snapshot_initial_job(spark, tables_dir, run_ts=HISTORY_RUN):
    """First run of the user history: one open version per raw user key, published."""
    location = new_work_dir(spark, "user-history")
    users = models.dim_user(raw_events(spark, tables_dir))
    path = warehouse.advance_user_history(spark, users, location, run_ts)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def scd2_change_set_job(spark, tables_dir, run_ts=FEED_RUN):
    """Classify users for one feed run against the open history versions."""
    snapshot = segment_feed(spark, tables_dir).where(F.col("run_ts") == F.lit(run_ts)).distinct()
    return scd.change_set(stored_history(spark, tables_dir), snapshot, "user_key", ["segment"]).select(
        "user_key", "change", "old_segment", "new_segment"
    )


def feed_history(spark, tables_dir) -> DataFrame:
    """The stored history with every feed run applied, in run order (lazy)."""
    feed = segment_feed(spark, tables_dir).select("run_ts", "user_key", "user_id", "user_name", "segment")
    return scd.apply_snapshot_runs(
        stored_history(spark, tables_dir), feed, "user_key", ["segment"], ["user_id", "user_name"]
    ).select(*HISTORY_COLUMNS)


def scd2_apply_feed_runs_job(spark, tables_dir):
    """Apply all feed runs to the stored history; publish the history after each run.

    The runs are applied in one pass; the version published for run ``t`` is the
    result restricted to what was known at ``t`` (versions started by then, with ends
    after ``t`` still open).
    """
    history = feed_history(spark, tables_dir)
    location = new_work_dir(spark, "segment-history")
    history.write.parquet(f"{location}/_applied")
    applied = spark.read.parquet(f"{location}/_applied")
    runs = [r["run_ts"] for r in segment_feed(spark, tables_dir).select("run_ts").distinct().orderBy("run_ts").collect()]
    path = None
    for t in runs:
        at_t = F.lit(t).cast("timestamp")
        known = applied.where(F.col("valid_from") <= at_t).withColumn(
            "valid_to", F.when(F.col("valid_to") <= at_t, F.col("valid_to"))
        )
        path = catalog.publish_table(spark, known, location, "snapshots", "user_segment_history")
    return spark.read.parquet(path).select(*HISTORY_COLUMNS) if path else applied


def scd2_late_runs_job(spark, tables_dir):
    """Apply the feed runs one at a time, the latest first; the corrected history."""
    feed = segment_feed(spark, tables_dir)
    corrected = LateRunHistory(spark, new_work_dir(spark, "late-runs"), "user_segment_history", "user_key", ["segment"], ["user_id", "user_name"])
    corrected.start(stored_history(spark, tables_dir))
    for run in feed.select("run_ts").distinct().orderBy(F.desc("run_ts")).collect():
        corrected.add_runs(feed.where(F.col("run_ts") == F.lit(run["run_ts"])))
    return corrected.read().select(*HISTORY_COLUMNS)


def segment_history_as_of_job(spark, tables_dir, instant=AS_OF_INSTANT):
    """Each user's segment version valid at one instant."""
    return scd.as_of(feed_history(spark, tables_dir), instant, "user_key", ["segment", "valid_from"])


def segment_history_integrity_job(spark, tables_dir):
    """Problems found in the stored history (none for a clean one)."""
    return integrity.history_problems(stored_history(spark, tables_dir))


def events_with_segment_at_time_job(spark, tables_dir):
    """Each fact event with the segment version of its user at event time."""
    return analytics.events_with_segment(fact(spark, tables_dir), feed_history(spark, tables_dir))


def funnel_by_segment_job(spark, tables_dir):
    """Distinct viewers, cart adders and buyers per segment held at event time."""
    attributed = analytics.events_with_segment(fact(spark, tables_dir), feed_history(spark, tables_dir),
                                               extra=("event_type",))
    return analytics.funnel_by_segment(attributed)


# ----------------------------------------------------------------------------- refresh

def refresh_warehouse_job(spark, tables_dir, run_ts=HISTORY_RUN):
    """Quality-gated refresh of the raw table as stored."""
    location = new_work_dir(spark, "warehouse")
    return warehouse.refresh_warehouse(spark, raw_events(spark, tables_dir), location, run_ts).report


def cleaned_raw(spark, tables_dir) -> DataFrame:
    return raw_events(spark, tables_dir).where(F.col("event_id").isNotNull())


def refresh_warehouse_cleaned_job(spark, tables_dir, run_ts=HISTORY_RUN):
    """Refresh after dropping raw rows without an event id, so all checks run."""
    location = new_work_dir(spark, "warehouse")
    return warehouse.refresh_warehouse(spark, cleaned_raw(spark, tables_dir), location, run_ts, gate=False).report


def refresh_warehouse_rerun_job(spark, tables_dir, first=HISTORY_RUN, second=HISTORY_RUN + dt.timedelta(hours=1)):
    """Two cleaned refreshes an hour apart; returns the user history after the second."""
    location = new_work_dir(spark, "warehouse")
    raw = cleaned_raw(spark, tables_dir)
    warehouse.refresh_warehouse(spark, raw, location, first, gate=False)
    result = warehouse.refresh_warehouse(spark, raw, location, second, gate=False)
    return spark.read.parquet(result.published[warehouse.USER_HISTORY[1]]).select(*HISTORY_COLUMNS)
