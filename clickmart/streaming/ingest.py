"""Continuous ingest of the topic into the raw event table.

The stream decodes each message and hands every micro-batch to :class:`IngestSink`
through ``foreachBatch``. Per batch the sink

* skips an empty batch without writing or creating anything;
* creates the raw table from the batch schema if it is absent;
* keeps the first message per ``event_id`` in arrival order, drops ids the table holds,
  and appends the rest (plus every NULL-id row) from the executors;
* commits the append under a tag made of the stream's id and the batch id, so a batch
  that is retried after its data landed is not applied twice;
* records rows received and inserted, and raises on any error so the batch is retried
  when the stream restarts from its checkpoint.

The dedup state is the raw table itself: it outlives the checkpoint, and a replay under
a fresh checkpoint adds no keyed row again (NULL-id rows are appended again, as they
never conflict).
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import fs
from clickmart.functions.events import ARRIVAL_ORDER, EVENT_COLUMNS, all_fields_null, decode_messages
from clickmart.operators.insert import DEFAULT_BROADCAST_MAX_KEYS, BatchCounts, insert_if_absent


def decoded_stream(messages: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """Decode a message stream, carrying the ordering columns and ``keep`` through.

    Ordering columns the stream does not have yet (a line position assigned per batch)
    are left for the sink to add.
    """
    carried = [c for c in dict.fromkeys([*order_by, *keep]) if c in messages.columns]
    return decode_messages(messages, keep=carried)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The persistent id of the stream that owns ``checkpoint`` (stable across restarts)."""
    return json.loads(fs.read_text(spark, f"{checkpoint}/metadata"))["id"]


@dataclass
class BatchLog:
    """Per-batch counts reported by the sink, in the order batches ran."""

    rows: list = field(default_factory=list)
    lock: threading.Lock = field(default_factory=threading.Lock)

    def add(self, batch_id: int, counts: BatchCounts) -> None:
        with self.lock:
            self.rows.append((batch_id, counts.received, counts.inserted, counts.table_created, counts.skipped))


class IngestSink:
    """``foreachBatch`` callable: insert-if-absent of each batch into ``table``."""

    def __init__(
        self,
        table,
        checkpoint: str,
        key: str = "event_id",
        order_by: Sequence[str] = ARRIVAL_ORDER,
        broadcast_max_keys: int = DEFAULT_BROADCAST_MAX_KEYS,
        reject: Callable[[DataFrame, str], None] | None = None,
        log: BatchLog | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.table = table
        self.checkpoint = checkpoint
        self.key = key
        self.order_by = list(order_by)
        self.broadcast_max_keys = broadcast_max_keys
        self.reject = reject
        self.log = log if log is not None else BatchLog()
        self.prepare = prepare
        self._stream_id: str | None = None

    def tag(self, spark: SparkSession, batch_id: int) -> str:
        if self._stream_id is None:
            self._stream_id = stream_id(spark, self.checkpoint)
        return f"batch-{self._stream_id}-{batch_id:010d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.prepare is not None:
            batch = self.prepare(batch)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            received = batch.count()
            if received == 0:
                self.log.add(batch_id, BatchCounts(0, 0))
                return
            tag = self.tag(spark, batch_id)
            null_sink = None
            if self.reject is not None:
                def null_sink(rows: DataFrame) -> None:
                    self.reject(rows, tag)
            counts = insert_if_absent(
                batch, self.table, self.key, self.order_by, tag=tag, received=received,
                broadcast_max_keys=self.broadcast_max_keys, null_key_sink=null_sink,
            )
            self.log.add(batch_id, counts)
        finally:
            batch.unpersist()


def start_ingest(
    decoded: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingest query. ``available_now`` drains what is there and stops."""
    writer = decoded.writeStream.foreachBatch(sink).outputMode("update").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_drained(decoded: DataFrame, sink, checkpoint: str) -> None:
    """Run the ingest over everything available now and wait; errors are raised."""
    query = start_ingest(decoded, sink, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def quarantine_writer(spark: SparkSession, path: str) -> Callable[[DataFrame, str], None]:
    """Reject path for rows without an event id: position, payload text and a reason.

    Written as one folder per batch tag, so a retried batch lands its rejects once.
    """
    def write(rows: DataFrame, tag: str) -> None:
        target = f"{path}/{tag}"
        if fs.exists(spark, target):
            return
        out = rows.select(
            "kafka_partition", "kafka_offset", "broker_ts",
            F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
            F.when(all_fields_null(), "unparsed").otherwise("missing_event_id").alias("reason"),
        )
        staging = f"{path}/_staging/{tag}-{uuid.uuid4().hex[:8]}"
        out.write.parquet(staging)
        fs.commit(spark, staging, target)

    return write


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, payload string, reason string"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


__all__ = [
    "BatchLog", "IngestSink", "decoded_stream", "quarantine_writer", "read_quarantine", "run_until_drained",
    "start_ingest", "EVENT_COLUMNS",
]


def backfill(messages: DataFrame, table, key: str = "event_id", order_by: Sequence[str] = ARRIVAL_ORDER,
             broadcast_max_keys: int = DEFAULT_BROADCAST_MAX_KEYS) -> BatchCounts:
    """Load a whole slice of the topic into ``table`` in one batch job, insert-if-absent.

    Same rules as the stream: first message per id in arrival order, stored ids skipped,
    NULL-id rows always appended. Each call is a new commit, so running it again adds
    only the NULL-id rows again.
    """
    rows = decoded_stream(messages, order_by)
    return insert_if_absent(rows, table, key, order_by, tag=None, broadcast_max_keys=broadcast_max_keys)
