"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from clickmart import jobs
from clickmart.plans import reference_sql

TABLES = ("event_messages", "landed_events", "user_segments", "segment_history")
QUERIES = {
    "scan_raw_table": jobs.scan_raw_table_job,
    "stage_events": jobs.stage_events_job,
    "fact_events": jobs.fact_events_job,
    "dim_product": jobs.dim_product_job,
    "dim_date": jobs.dim_date_job,
    "dim_user": jobs.dim_user_job,
    "check_not_null_raw_ids": jobs.check_not_null_raw_ids_job,
    "check_accepted_event_types": jobs.check_accepted_event_types_job,
    "daily_event_counts": jobs.daily_event_counts_job,
    "daily_revenue_by_category": jobs.daily_revenue_by_category_job,
    "daily_active_users": jobs.daily_active_users_job,
    "product_funnel": jobs.product_funnel_job,
    "top_products_by_revenue_daily": jobs.top_products_by_revenue_daily_job,
    "weekday_weekend_mix": jobs.weekday_weekend_mix_job,
    "user_activity_summary": jobs.user_activity_summary_job,
    "new_users_by_date": jobs.new_users_by_date_job,
    "cart_without_purchase": jobs.cart_without_purchase_job,
    "products_bought_together": jobs.products_bought_together_job,
    "customer_rfm_scores": jobs.customer_rfm_scores_job,
    "purchase_journeys": jobs.purchase_journeys_job,
    "user_sessions": jobs.user_sessions_job,
    "weekly_cohort_retention": jobs.weekly_cohort_retention_job,
    "user_snapshot_initial": jobs.user_snapshot_initial_job,
    "scd2_change_set": jobs.scd2_change_set_job,
}


def normalize(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df):
    local_utc = []
    for row in df.collect():
        vals = []
        for v in row:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(normalize(v))
        local_utc.append(tuple(vals))
    return sorted(local_utc, key=repr)


def duck_rows(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def test_every_sql_file_has_a_query():
    assert set(reference_sql.names()) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got = spark_rows(QUERIES[name](spark, folder))
    want = duck_rows(reference_sql.load(name), folder)
    assert len(got) == len(want)
    assert got == want
