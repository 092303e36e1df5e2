"""Staging view, event fact and the dimensions, as pure DataFrame transforms.

Dimensions take the distinct keys first and derive their attributes afterwards, so the
shuffle carries one narrow column. Every transform keeps NULL keys as a row of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import calendar, keys
from clickmart.functions.events import EVENT_COLUMNS

STAGED_COLUMNS = ("event_id", "user_key", "product_key", "event_type", "quantity", "amount")
FACT_SCHEMA = ("event_id string, user_key int, product_key int, date_key date, event_type string, quantity int, amount double, "
               "event_ts timestamp")
FACT_COLUMNS = ("event_id", "user_key", "product_key", "date_key", "event_type", "quantity", "amount", "event_ts")


def stage_events(raw: DataFrame) -> DataFrame:
    """Six event fields as stored plus the event time as a timestamp and a UTC date."""
    ts = calendar.millis_to_timestamp(F.col("event_ts"))
    return raw.select(*STAGED_COLUMNS, ts.alias("event_timestamp"), F.to_date(ts).alias("event_date"))


def fact_events(raw: DataFrame) -> DataFrame:
    """Distinct staged rows over all eight columns, the date renamed to ``date_key``.

    The date follows from the time, so distinct over the other seven columns gives the same
    rows. It is taken on the raw columns, so the shuffle carries the narrow row; numbers that are
    no time are NULL by then. NULL equals NULL and NaN equals NaN; rows sharing only an id survive.
    """
    known = F.when(calendar.millis_to_timestamp(F.col("event_ts")).isNotNull(), F.col("event_ts"))
    distinct_raw = raw.select(*EVENT_COLUMNS).withColumn("event_ts", known).distinct()
    ts = calendar.millis_to_timestamp(F.col("event_ts"))
    return distinct_raw.select(
        "event_id", "user_key", "product_key", F.to_date(ts).alias("date_key"),
        "event_type", "quantity", "amount", ts.alias("event_ts"),
    )


def dim_product(keys_df: DataFrame, key_col: str = "product_key") -> DataFrame:
    """One row per observed product key with id, name, category and price."""
    k = F.col("product_key")
    return (
        keys_df.select(F.col(key_col).alias("product_key")).distinct()
        .select(
            k,
            keys.label(keys.PRODUCT_ID_PREFIX, k).alias("product_id"),
            keys.label(keys.PRODUCT_NAME_PREFIX, k).alias("product_name"),
            keys.product_category(k).alias("category"),
            keys.product_price(k).alias("price"),
        )
    )


def dim_date(dates_df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """One row per observed date with calendar parts, Sunday = 0 and the day type."""
    d = F.col("event_date")
    return (
        dates_df.select(F.col(date_col).alias("event_date")).distinct()
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            calendar.day_of_week(d).alias("day_of_week"),
            calendar.day_type(d).alias("day_type"),
        )
    )


def dim_user(raw: DataFrame) -> DataFrame:
    """Current user dimension: one row per user key seen, attributes derived from it."""
    k = F.col("user_key")
    return (
        raw.select("user_key").distinct()
        .select(
            k,
            keys.label(keys.USER_ID_PREFIX, k).alias("user_id"),
            keys.label(keys.USER_NAME_PREFIX, k).alias("user_name"),
            keys.user_segment(k).alias("segment"),
        )
    )
