"""The topic's Kafka form without a broker, publishing, and what a refresh leaves in the catalog."""

import datetime as dt

from clickmart import fs
from clickmart.plans.warehouse import refresh_warehouse
from clickmart.session import new_work_dir
from clickmart.sources import catalog
from clickmart.sources.topic import _from_kafka_columns, kafka_options, payload_text_stream, publish_to_files, read_published_messages

RAW = "event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint"


def test_kafka_options():
    assert kafka_options("host:1", "events") == {
        "kafka.bootstrap.servers": "host:1", "subscribe": "events", "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert kafka_options("host:1", "events", max_offsets_per_trigger=7)["maxOffsetsPerTrigger"] == "7"


def test_kafka_columns_become_message_columns(spark):
    kafka = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    time = dt.datetime(2026, 3, 2)
    row = _from_kafka_columns(spark.createDataFrame([(None, b"{}", "events", 3, 9, time, 0)], kafka)).first()
    assert row.asDict() == {"topic": "events", "kafka_partition": 3, "kafka_offset": 9, "broker_ts": time, "value": bytearray(b"{}")}


def test_publishing_returns_the_number_of_messages(spark, scratch):
    messages = spark.createDataFrame([("t", b"a"), ("t", b"a"), ("t", None)], "topic string, value binary")
    assert publish_to_files(messages, f"{scratch}/topic") == 3
    assert sorted(str(r.value) for r in read_published_messages(spark, f"{scratch}/topic").collect()) == sorted(str(r.value) for r in messages.collect())


def test_a_payload_with_a_line_feed_is_one_message(spark, scratch):
    fs.mkdirs(spark, f"{scratch}/lines")
    fs.write_text(spark, f"{scratch}/lines/1.txt", "a\nb\x1e\n\x1e\nc\x1e\n")
    stream = payload_text_stream(spark, f"{scratch}/lines", line_end="\x1e\n").select("value")
    query = stream.writeStream.format("memory").queryName("payload_lines").trigger(availableNow=True).option("checkpointLocation", f"{scratch}/c").start()
    query.awaitTermination()
    values = [r.value if r.value is None else bytes(r.value) for r in spark.table("payload_lines").collect()]
    assert sorted(values, key=str) == [None, b"a\nb", b"c"]


def test_a_refresh_leaves_views_and_namespaces(spark):
    location = new_work_dir(spark, "refresh-test")
    raw = spark.createDataFrame([("a", 1, 2, "purchase", 1, 5.0, 0), ("b", 1, 2, "page_view", 0, 0.0, None)], RAW)
    for hour in (1, 2):
        refresh_warehouse(spark, raw, location, dt.datetime(2026, 3, 30, hour, tzinfo=dt.timezone.utc))
    assert {"staging", "marts", "snapshots"} <= {r.namespace for r in spark.sql("SHOW DATABASES").collect()}
    staged = spark.table("stg_events").orderBy("event_id").collect()
    assert [(r.event_id, r.event_date) for r in staged] == [("a", dt.date(1970, 1, 1)), ("b", None)]
    assert spark.table("marts.fact_events").count() == 2 and spark.table("marts.dim_product").count() == 1
    table = f"{location}/marts/fact_events"
    assert len(fs.list_names(spark, table)) == 2
    assert catalog.purge_versions(spark, location, "marts", "fact_events") == []
    assert fs.list_names(spark, table) == ["v000002"] and spark.table("marts.fact_events").count() == 2
