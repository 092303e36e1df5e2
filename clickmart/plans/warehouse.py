"""The quality-gated warehouse refresh.

Order of one refresh at run time ``t``:

1. source checks on the raw table (``event_id`` unique and not NULL);
2. if any source check fails the refresh stops: marts and history are not built and
   their checks are reported as skipped;
3. otherwise the fact is published from the raw table, the product, date and user
   dimensions from the published fact (one narrow column each), and the user history
   is advanced to ``t`` from its previous version;
4. mart checks run on the published tables. A failed mart check fails the refresh but
   leaves that mart published, as a new version next to the previous one.

The raw table is one DataFrame, hence one file listing, for the whole refresh.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.calendar import DAY_TYPES
from clickmart.functions.events import EVENT_TYPES
from clickmart.functions.keys import CATEGORIES
from clickmart.operators import history as scd
from clickmart.operators.quality import Check, failure_counts, skipped
from clickmart.plans import models
from clickmart.sources import catalog

SOURCE_CHECKS = (
    Check("raw_events", "event_id", "unique"),
    Check("raw_events", "event_id", "not_null"),
)
MART_CHECKS = (
    Check("fact_events", "event_id", "unique"),
    Check("fact_events", "event_id", "not_null"),
    Check("fact_events", "event_type", "accepted_values", EVENT_TYPES),
    Check("dim_product", "product_key", "unique"),
    Check("dim_product", "product_key", "not_null"),
    Check("dim_product", "category", "accepted_values", CATEGORIES),
    Check("dim_date", "event_date", "unique"),
    Check("dim_date", "event_date", "not_null"),
    Check("dim_date", "day_type", "accepted_values", DAY_TYPES),
)
ALL_CHECKS = SOURCE_CHECKS + MART_CHECKS

USER_HISTORY = ("snapshots", "dim_user_snapshot")
USER_ATTRS = ("user_id", "user_name")
USER_TRACKED = ("segment",)


def build_marts(raw: DataFrame) -> dict[str, DataFrame]:
    """The three marts over a raw table, lazily (nothing is written)."""
    fact = models.fact_events(raw)
    return {
        "fact_events": fact,
        "dim_product": models.dim_product(fact),
        "dim_date": models.dim_date(fact, "date_key"),
    }


def check_report(raw: DataFrame) -> DataFrame:
    """All eleven checks with no gate, marts built from ``raw`` as it is."""
    tables = {"raw_events": raw.select("event_id"), **build_marts(raw)}
    return failure_counts(tables, ALL_CHECKS)


def advance_user_history(spark: SparkSession, users: DataFrame, location: str, run_ts) -> str:
    """Apply the current user dimension at ``run_ts`` to the stored history; publish it."""
    namespace, name = USER_HISTORY
    stored = catalog.read_published(spark, location, namespace, name)
    if stored is None:
        stored = scd.empty_history(spark, "user_key int", [("user_id", "string"), ("user_name", "string"),
                                                           ("segment", "string")])
    # The user dimension is distinct on the key by construction.
    updated = scd.snapshot_at(stored, users, "user_key", USER_TRACKED, USER_ATTRS, run_ts, unique_keys=True)
    return catalog.publish_table(spark, updated, location, namespace, name)


@dataclass
class RefreshResult:
    report: DataFrame
    ok: bool
    published: dict[str, str]


def refresh_warehouse(spark: SparkSession, raw: DataFrame, location: str, run_ts, gate: bool = True) -> RefreshResult:
    """Run one quality-gated refresh; see the module docstring for the order of steps."""
    source = failure_counts({"raw_events": raw.select("event_id")}, SOURCE_CHECKS)
    source_rows = source.collect()
    spark_rows = [tuple(r) for r in source_rows]
    source_df = spark.createDataFrame(spark_rows, "table_name string, column_name string, check_type string, "
                                                  "failures bigint, status string")
    if gate and any(r["failures"] > 0 for r in source_rows):
        return RefreshResult(source_df.unionByName(skipped(spark, MART_CHECKS)), False, {})

    for namespace in ("staging", "marts", "snapshots"):
        catalog.ensure_namespace(spark, namespace, location)
    staged = models.stage_events(raw)
    staged.createOrReplaceTempView("stg_events")

    published = {"fact_events": catalog.publish_table(spark, models.fact_events(raw), location, "marts", "fact_events")}
    fact = spark.read.parquet(published["fact_events"])
    published["dim_product"] = catalog.publish_table(spark, models.dim_product(fact), location, "marts", "dim_product")
    published["dim_date"] = catalog.publish_table(spark, models.dim_date(fact, "date_key"), location, "marts",
                                                  "dim_date")
    published[USER_HISTORY[1]] = advance_user_history(spark, models.dim_user(fact), location, run_ts)

    marts = {name: spark.read.parquet(path) for name, path in published.items() if name in
             ("fact_events", "dim_product", "dim_date")}
    mart_rows = failure_counts(marts, MART_CHECKS).collect()
    rows = spark_rows + [tuple(r) for r in mart_rows]
    ok = all(r[4] == "pass" for r in rows)
    report = spark.createDataFrame(rows, source_df.schema)
    return RefreshResult(report, ok, published)
