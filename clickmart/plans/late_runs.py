"""A user history that snapshot runs may reach in any order.

Which versions a late run starts, moves or removes depends on what every other run saw, also on
runs that changed nothing at the time. So the runs are stored as they arrive, and the history is
what all of them give in the order of their times, on top of the history there was before any.

Layout below a location::

    base/                the history before the first run
    runs/<run time>/     one stored run
    snapshots/<name>/    the published versions of the history
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import fs
from clickmart.operators import history as scd
from clickmart.sources import catalog


class LateRunHistory:
    """The history below ``location``; see the module's description."""

    def __init__(self, spark: SparkSession, location: str, name: str, key: str, tracked: list[str], attributes: list[str]):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name
        self.key = key
        self.tracked = tracked
        self.attributes = attributes

    def start(self, history: DataFrame) -> None:
        """Store the history that runs build on, unless there is one."""
        staging = f"{self.location}/_staging-{uuid.uuid4().hex}"
        if not fs.exists(self.spark, f"{self.location}/base"):
            history.write.parquet(staging)
            fs.commit(self.spark, staging, f"{self.location}/base")

    def read(self) -> DataFrame:
        """The history as last published."""
        published = catalog.read_published(self.spark, self.location, "snapshots", self.name)
        return published if published is not None else self.spark.read.parquet(f"{self.location}/base")

    def add_runs(self, runs: DataFrame) -> None:
        """Store the runs in ``runs`` (run_ts, key, attributes, tracked columns) and publish the history.

        A run whose time is stored already is not stored again. A run from before the starting
        history is an error. Until the new history is written, the old one stays published; a
        failed call is finished by repeating it or by the next run.
        """
        columns = ["run_ts", self.key, *self.attributes, *self.tracked]
        base = self.spark.read.parquet(f"{self.location}/base")
        scd.validate_runs(base, runs.select(*columns).distinct(), self.key, "run_ts")
        micros = F.unix_micros("run_ts").alias("run")
        for run in sorted(r["run"] for r in runs.select(micros).distinct().collect()):
            target = f"{self.location}/runs/{run:020d}"
            if not fs.exists(self.spark, target):
                staging = f"{self.location}/_staging-{uuid.uuid4().hex}"
                runs.where(micros == run).select(*columns).distinct().write.parquet(staging)
                fs.commit(self.spark, staging, target)
        stored = [f"{self.location}/runs/{name}" for name in fs.list_names(self.spark, f"{self.location}/runs")]
        corrected = scd.apply_snapshot_runs(base, self.spark.read.parquet(*stored), self.key, self.tracked, self.attributes, validate=False)
        catalog.publish_table(self.spark, corrected, self.location, "snapshots", self.name)
