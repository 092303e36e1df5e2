"""Which fields and value types payloads carry, to notice what decoding drops."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.events import EVENT_COLUMNS

KINDS = {str: "text", int: "integer", float: "fraction", bool: "boolean", type(None): "null", dict: "object", list: "array"}
SEEN = pa.schema([("field", pa.string()), ("kind", pa.string()), ("messages", pa.int64()),
                  ("first_seen", pa.timestamp("us", "UTC")), ("last_seen", pa.timestamp("us", "UTC"))])


def _no_constant(name: str):
    raise ValueError(f"{name} is no standard JSON")


# Numbers only count by how they are written, so none is too large.
_DECODER = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_no_constant)


def payload_fields(value: bytes | None) -> dict[str, str]:
    """The kind of each top-level field of one JSON object; nothing for other payloads."""
    try:
        found = _DECODER.decode((value or b"").decode("utf-8"))
        return {name.encode("utf-8", "replace").decode(): KINDS[type(x)] for name, x in found.items()} if isinstance(found, dict) else {}
    except (ValueError, RecursionError):
        return {}


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and times of each field and kind in a batch."""
    for batch in batches:
        seen = {}
        for value, time in zip(batch["value"].to_pylist(), batch["broker_ts"].cast(pa.int64()).to_pylist()):
            for pair in payload_fields(value).items():
                n, first, last = seen.get(pair, (0, time, time))
                seen[pair] = (n + 1, min(first, time), max(last, time))
        columns = list(zip(*[(*pair, *numbers) for pair, numbers in seen.items()])) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i > 1 else pa.string()).cast(SEEN.types[i]) for i, c in enumerate(columns)], schema=SEEN)


def field_profile(messages: DataFrame) -> DataFrame:
    """(field, kind, in_schema, messages, first_seen, last_seen) over (value, broker_ts).

    Only payloads that are one standard JSON object in valid UTF-8 count. Of a repeated name the
    last value counts.
    """
    seen = messages.select("value", "broker_ts").mapInArrow(_seen, "field string, kind string, messages long, first_seen timestamp, last_seen timestamp")
    return seen.groupBy("field", "kind").agg(
        F.first(F.col("field").isin(*EVENT_COLUMNS)).alias("in_schema"), F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
