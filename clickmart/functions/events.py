"""The event record, its JSON wire form, and the topic message layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven fields of an event, in their stored order. Every field is nullable: ingest
# enforces no domain, so malformed messages land as partly or wholly NULL rows.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("user_key", T.IntegerType(), True),
        T.StructField("product_key", T.IntegerType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("event_ts", T.LongType(), True),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

# A topic message as the ingest reads it: the Kafka source columns under stable names.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "broker_ts")
# Arrival order of messages: broker append time, then partition and offset.
ARRIVAL_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")

EVENT_TYPES = ("page_view", "add_to_cart", "purchase")


def decode_payload(value: Column) -> Column:
    """Parse a UTF-8 JSON payload into a struct of the seven event fields.

    Permissive parsing: a field of the wrong type is NULL while the others survive, a
    number in a text field becomes its text, ``"NaN"`` in ``amount`` is NaN, single
    quotes are accepted, unknown fields are ignored and the last of a repeated key wins.
    A payload that is not a JSON object decodes to NULL, which flattens to an all-NULL row.
    """
    return F.from_json(value.cast("string"), EVENT_SCHEMA)


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per message with the seven typed event fields, plus the ``keep`` columns."""
    decoded = messages.select(*[F.col(c) for c in keep], decode_payload(F.col("value")).alias("_event"))
    return decoded.select(*keep, *[F.col(f"_event.{c}").alias(c) for c in EVENT_COLUMNS])


def event_json(df: DataFrame) -> Column:
    """JSON text of the seven event fields, NULL fields written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})


def encode_events(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One UTF-8 JSON payload per row, the inverse of :func:`decode_messages`.

    NaN is written as the text ``"NaN"``, which decodes back to NaN.
    """
    return df.select(*keep, F.encode(event_json(df), "UTF-8").alias("payload"))


def all_fields_null(prefix: str = "") -> Column:
    """True when all seven event fields are NULL."""
    cond = F.lit(True)
    for c in EVENT_COLUMNS:
        cond = cond & F.col(prefix + c).isNull()
    return cond


def any_field_null(prefix: str = "") -> Column:
    cond = F.lit(False)
    for c in EVENT_COLUMNS:
        cond = cond | F.col(prefix + c).isNull()
    return cond
