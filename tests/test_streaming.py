"""Ingest stream over a folder of message files written by the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickmart import fs
from clickmart.functions.events import MESSAGE_SCHEMA
from clickmart.sources.tables import ParquetEventTable
from clickmart.sources.topic import message_file_stream
from clickmart.streaming.ingest import BatchLog, IngestSink, decoded_stream, run_until_drained

UTC = dt.timezone.utc


def message(offset, event_id, amount, partition=0):
    # Invented events, made up for the test.
    payload = None if event_id == "junk" else json.dumps(
        {"event_id": event_id, "user_key": 1, "product_key": 2, "event_type": "purchase",
         "quantity": 1, "amount": amount, "event_ts": 1772409600000 + offset})
    ts = dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=offset)
    return ("storefront.events", partition, offset, ts, None if payload is None else payload.encode())


def add_file(spark, folder, name, msgs, order):
    path = f"{folder}/_{name}"
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
    (src,) = fs.list_files(spark, path)
    dst = f"{folder}/{name}.parquet"
    fs.rename(spark, src, dst)
    fs.set_modification_time(spark, dst, 1_900_000_000_000 + order * 1000)


def contents(table):
    return sorted(((r["event_id"], r["amount"]) for r in table.read().collect()), key=repr)


def run(spark, folder, table, checkpoint, sink_cls=IngestSink, log=None, **kw):
    stream = decoded_stream(message_file_stream(spark, folder, 1))
    run_until_drained(stream, sink_cls(table, checkpoint, log=log, **kw), checkpoint)


@pytest.fixture()
def topic(spark, scratch):
    folder = f"{scratch}/topic"
    fs.mkdirs(spark, folder)
    return folder


def test_dedup_within_and_across_batches_and_resume(spark, scratch, topic):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    checkpoint = f"{scratch}/cp"
    add_file(spark, topic, "a", [message(0, "e1", 1.0), message(1, "e1", 2.0), message(2, "junk", 0),
                                 message(3, None, 5.0)], 0)
    log = BatchLog()
    run(spark, topic, table, checkpoint, log=log)
    assert contents(table) == sorted([("e1", 1.0), (None, None), (None, 5.0)], key=repr)
    add_file(spark, topic, "b", [message(4, "e1", 9.0), message(5, "e2", 3.0), message(6, "e2", 4.0)], 1)
    run(spark, topic, table, checkpoint, log=log)
    assert contents(table) == sorted([("e1", 1.0), (None, None), (None, 5.0), ("e2", 3.0)], key=repr)
    assert [(r[1], r[2]) for r in log.rows] == [(4, 3), (3, 1)]


def test_fresh_checkpoint_replay_adds_only_null_ids(spark, scratch, topic):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    add_file(spark, topic, "a", [message(0, "e1", 1.0), message(1, None, 2.0)], 0)
    run(spark, topic, table, f"{scratch}/cp1")
    run(spark, topic, table, f"{scratch}/cp2")
    assert contents(table) == sorted([("e1", 1.0), (None, 2.0), (None, 2.0)], key=repr)


class FailAfterLanding(IngestSink):
    failed = False

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if not FailAfterLanding.failed:
            FailAfterLanding.failed = True
            raise RuntimeError("injected failure after the write landed")


def test_batch_retried_after_landing_is_applied_once(spark, scratch, topic):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    checkpoint = f"{scratch}/cp"
    add_file(spark, topic, "a", [message(0, "e1", 1.0), message(1, None, 2.0)], 0)
    with pytest.raises(Exception):
        run(spark, topic, table, checkpoint, sink_cls=FailAfterLanding)
    run(spark, topic, table, checkpoint)
    assert contents(table) == sorted([("e1", 1.0), (None, 2.0)], key=repr)


def test_empty_topic_creates_nothing(spark, scratch, topic):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    add_file(spark, topic, "a", [message(0, "e1", 1.0)][:0], 0)
    log = BatchLog()
    run(spark, topic, table, f"{scratch}/cp", log=log)
    assert not table.exists()
    assert sum(r[1] for r in log.rows) == 0


def test_stored_rows_are_never_updated(spark, scratch, topic):
    table = ParquetEventTable(spark, f"{scratch}/raw")
    seed = spark.createDataFrame([("e1", 1, 2, "purchase", 1, 100.0, 5)], table.schema)
    seed.write.parquet(table.path)
    add_file(spark, topic, "a", [message(0, "e1", 1.0), message(1, "e2", 2.0)], 0)
    run(spark, topic, table, f"{scratch}/cp")
    assert contents(table) == [("e1", 100.0), ("e2", 2.0)]
    assert table.read().where(F.col("event_id") == "e1").count() == 1
