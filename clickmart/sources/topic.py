"""The event topic: Kafka when a broker is reachable, folders of files otherwise.

Every reader returns the message columns ``topic, kafka_partition, kafka_offset,
broker_ts, value`` so decoding and ingest do not depend on where messages come from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.events import MESSAGE_SCHEMA


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Source options: one topic from the earliest offset, lost offsets tolerated."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def _from_kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Streaming read of a Kafka topic (needs the spark-sql-kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **options))
    return _from_kafka_columns(reader.load())


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet message files, oldest file first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def payload_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, line_end: str = "\n") -> DataFrame:
    """Streaming read of payload files, one message per line; payloads must not hold ``line_end``.

    Lines carry no topic position, so arrival order is the file's modification time and
    path, then the line's place in the file. The place is known only once a batch is
    static: apply :func:`with_line_position` to each micro-batch. ``kafka_partition``
    is NULL and an empty line is a NULL payload.
    """
    reader = spark.readStream.format("text").option("lineSep", line_end)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path)
    return lines.select(
        F.lit(None).cast("string").alias("topic"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
        F.when(F.col("value") == "", F.lit(None)).otherwise(F.col("value")).cast("binary").alias("value"),
    )


# Arrival order of lines read by :func:`payload_text_stream`.
LINE_ORDER = ("file_time", "file_path", "file_block_start", "line_position")


def with_line_position(batch: DataFrame) -> DataFrame:
    """Number the lines of a static batch in file order.

    A task reads one split of a file from its start, so within a split row ids rise with
    the line; together with the split's start offset they give the line's place.
    """
    return batch.withColumn("line_position", F.monotonically_increasing_id())


def _counted(messages: DataFrame) -> tuple[DataFrame, Observation]:
    counter = Observation(f"published_{uuid.uuid4().hex[:8]}")
    return messages.observe(counter, F.count(F.lit(1)).alias("messages")), counter


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> int:
    """Write ``value`` payloads to a topic, unkeyed, from the executors; returns their number.

    A task that is retried sends its messages again, which ingest drops by event id.
    """
    messages, counter = _counted(messages.select("value"))
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return int(counter.get["messages"])


def publish_to_files(messages: DataFrame, path: str) -> int:
    """Offline form of :func:`publish_to_kafka`: unkeyed messages as Parquet files at a new path."""
    messages, counter = _counted(messages.select("topic", "value"))
    messages.write.mode("errorifexists").parquet(path)
    return int(counter.get["messages"])


def read_published_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("topic string, value binary").parquet(path)
