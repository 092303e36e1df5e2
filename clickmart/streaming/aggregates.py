"""Streaming event counts per event hour and type, late events always counted.

The stream keeps the first message per event id in arrival order; there is no
watermark, so a late event updates its old hour whenever it arrives. The dedup state
is a table of one row per event id seen, with the hour, type and revenue that event
contributes. Every micro-batch appends its new ids as one atomic commit named after the
stream and batch id (the same insert-if-absent sink as the raw ingest), which makes the
state exactly-once across failures and restarts and independent of where batches are
cut. The counts are an aggregation over that state, so they are current after every
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.calendar import millis_to_timestamp
from clickmart.functions.events import ARRIVAL_ORDER
from clickmart.sources.tables import ParquetEventTable
from clickmart.streaming.ingest import IngestSink, decoded_stream

CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), True),
    T.StructField("hour", T.TimestampType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("revenue", T.DoubleType(), True),
])


def contributions(messages: DataFrame) -> DataFrame:
    """Decoded messages as (event_id, hour, event_type, revenue), with their position."""
    rows = decoded_stream(messages, ARRIVAL_ORDER)
    purchase = (F.col("event_type") == "purchase") & F.col("amount").isNotNull() & ~F.isnan("amount")
    return rows.select(
        *ARRIVAL_ORDER,
        "event_id",
        F.date_trunc("hour", millis_to_timestamp(F.col("event_ts"))).alias("hour"),
        "event_type",
        F.when(purchase, F.col("amount")).alias("revenue"),
    )


def counts_state(spark: SparkSession, state_path: str) -> ParquetEventTable:
    return ParquetEventTable(spark, state_path, CONTRIBUTION_SCHEMA)


def counts_sink(spark: SparkSession, state_path: str, checkpoint: str) -> IngestSink:
    """The ``foreachBatch`` sink that maintains the dedup state; NULL ids are dropped."""
    return IngestSink(counts_state(spark, state_path), checkpoint, reject=lambda rows, tag: None)


def hourly_counts(state: DataFrame) -> DataFrame:
    """Events and purchase revenue per (hour, event type) over the dedup state."""
    return (
        state.where(F.col("hour").isNotNull())
        .groupBy("hour", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
