"""Reports over the decoded topic: redeliveries, payload validity, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import calendar
from clickmart.functions.events import ARRIVAL_ORDER, EVENT_COLUMNS, all_fields_null, any_field_null


def check_unique_ids(decoded: DataFrame) -> DataFrame:
    """Event ids carried by two or more messages, with the number of messages."""
    return (
        decoded.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_event_report(decoded: DataFrame) -> DataFrame:
    """Per event id sent more than once: messages, distinct contents, partitions, first position.

    Two grouped passes, both combined map-side: (id, content, partition) first, then id.
    Distinct contents compare NULL to NULL and NaN to NaN, as grouping keys do.
    """
    content = [c for c in EVENT_COLUMNS if c != "event_id"]
    first = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    per_variant = (
        decoded.where(F.col("event_id").isNotNull())
        .groupBy("event_id", *content, "kafka_partition")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(first).alias("_first"))
    )
    per_id = per_variant.groupBy("event_id").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count_distinct(F.struct(*content)).alias("variants"),
        F.count_distinct("kafka_partition").alias("partitions"),
        F.min("_first").alias("_first"),
    )
    return per_id.where(F.col("messages") > 1).select(
        "event_id", "messages", "variants", "partitions",
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
    )


def decode_outcome() -> F.Column:
    """'unparsed', 'missing_event_id', 'partial' or 'complete' for a decoded row."""
    return (
        F.when(all_fields_null(), "unparsed")
        .when(F.col("event_id").isNull(), "missing_event_id")
        .when(any_field_null(), "partial")
        .otherwise("complete")
    )


def payload_error_profile(decoded_with_value: DataFrame) -> DataFrame:
    """Messages and payload bytes per (partition, decode outcome); every message counted."""
    return (
        decoded_with_value.groupBy("kafka_partition", decode_outcome().alias("outcome"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def late_arrivals_by_date(decoded: DataFrame) -> DataFrame:
    """Messages whose event date precedes their arrival date, per (event date, arrival date)."""
    event_date = F.to_date(calendar.millis_to_timestamp(F.col("event_ts")))
    arrival_date = F.to_date(F.col("broker_ts"))
    late = decoded.where(F.col("event_ts").isNotNull()).select(
        event_date.alias("event_date"), arrival_date.alias("arrival_date"), "event_type", "amount"
    ).where(F.col("event_date") < F.col("arrival_date"))
    purchase_amount = F.when(
        (F.col("event_type") == "purchase") & F.col("amount").isNotNull() & ~F.isnan("amount"), F.col("amount")
    )
    return late.groupBy("event_date", "arrival_date").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.coalesce(F.sum(purchase_amount), F.lit(0.0)).alias("late_purchase_amount"),
    )


def roundtrip_failures(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that do not survive encode then decode, with their copy counts."""
    from clickmart.functions.events import decode_payload, event_json

    original = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    back = raw.select(*EVENT_COLUMNS, decode_payload(F.encode(event_json(raw), "UTF-8")).alias("_rt"))
    # Struct equality compares field by field, NULL equal to NULL and NaN equal to NaN,
    # and references the decoded struct once, so each payload is parsed once.
    same = F.coalesce(original.eqNullSafe(F.col("_rt")), F.lit(False))
    return (
        back.where(~same)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
