"""Each user's visits, kept up to date while events stream in.

Every batch lands its new events in a table of numbered commits, which drops redelivered ones,
and then stores the session parts of each commit under the commit's number. Parts add up, so an
event can be any time late: a visit that it extends, or two that it joins, come out right when
the parts are read. A batch that failed half-way is made up for by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart import fs
from clickmart.plans import analytics, models
from clickmart.sources.commit_log import CommitLogTable
from clickmart.streaming.ingest import IngestSink

PARTS = ("user_key int, slot long, product_key int, first timestamp, last timestamp, events long, purchases long, spend double")


class SessionSink:
    """``foreachBatch`` callable that keeps the visits below ``location``; one stream at a time."""

    def __init__(self, spark: SparkSession, location: str, checkpoint: str, gap_minutes: int = 30):
        self.spark = spark
        self.parts_path = f"{location}/parts"
        self.gap_minutes = gap_minutes
        self.events = CommitLogTable(spark, f"{location}/events")
        self.ingest = IngestSink(self.events, checkpoint)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(batch.where("event_id is not null"), batch_id)
        self.update()

    def _stored(self) -> list[str]:
        return [name for name in fs.list_names(self.spark, self.parts_path) if name.isdigit()]

    def update(self) -> None:
        """Store the session parts of the events that landed since the last call."""
        done, number = max(map(int, self._stored()), default=0), self.events.snapshot().number
        if number > done:
            staging = f"{self.parts_path}/_staging-{uuid.uuid4().hex}"
            # Event ids are distinct, so no row of the fact repeats one of another commit.
            fact = models.fact_events(self.events.changes(done))
            analytics.session_parts(fact, self.gap_minutes).write.parquet(staging)
            fs.commit(self.spark, staging, f"{self.parts_path}/{number:010d}")

    def sessions(self) -> DataFrame:
        """All visits so far; can be read while the stream runs."""
        stored = [f"{self.parts_path}/{name}" for name in self._stored()]
        parts = self.spark.read.schema(PARTS).parquet(*stored) if stored else self.spark.createDataFrame([], PARTS)
        return analytics.sessions_of_parts(parts, self.gap_minutes)
