"""Keep the published fact and dimensions up to date from newly landed rows alone.

Layout below a location::

    <number>/fact/date=<date>/    the fact of the dates that update <number> touched
    <number>/dim_product/         dimensions, where they gained a row
    <number>/dim_date/
    <number>/_marts               which folders make up the marts as of this update

An update reads the raw table's changes since the last one, and rewrites only the dates they
fall on: the old rows of these dates and the new ones, made distinct. Everything that it changes
becomes visible by one rename, so readers and a failed update always have whole marts, and an
update that is repeated finds nothing left to do. Rows without event_id stay out, unless
``keyed_only`` is off.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import fs
from clickmart.plans import models
from clickmart.sources.commit_log import CommitLogTable

# How each dimension is built from fact rows, and its key.
DIMENSIONS = {
    "dim_product": (models.dim_product, "product_key"),
    "dim_date": (lambda fact: models.dim_date(fact, "date_key"), "event_date"),
}


PARTS_OF_DATE = 8


def _date() -> Column:
    """The date's name in the layout."""
    return F.coalesce(F.col("date_key").cast("string"), F.lit("none")).alias("date")


@dataclass
class Marts:
    """The folders of the published marts, and the last commit of the raw table in them."""

    number: int = 0
    source: int = 0
    dates: dict[str, str] = field(default_factory=dict)
    dimensions: dict[str, str] = field(default_factory=dict)


def merged(before: DataFrame, added: DataFrame) -> DataFrame:
    """The distinct rows of both, placed by date for writing, with one shuffle for both purposes.

    Each date is dealt into up to ``PARTS_OF_DATE`` parts, so that a large one takes several tasks.
    """
    part = F.pmod(F.hash("event_id", "user_key", "product_key", "event_ts"), F.lit(PARTS_OF_DATE)).alias("part")
    return before.unionByName(added).select("*", _date(), part).repartition("date", "part").distinct().drop("part")


class IncrementalMarts:
    """The marts below ``location``; see the module's description. One updater at a time."""

    def __init__(self, spark: SparkSession, location: str, keyed_only: bool = True):
        self.spark = spark
        self.keyed_only = keyed_only
        self.location = location.rstrip("/")

    def published(self) -> Marts:
        numbers = [int(n) for n in fs.list_names(self.spark, self.location) if n.isdigit()]
        return Marts(**json.loads(fs.read_text(self.spark, f"{self.location}/{max(numbers):06d}/_marts"))) if numbers else Marts()

    def _read(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.location}/{folder}" for folder in folders])

    def fact(self) -> DataFrame:
        return self._read(sorted(self.published().dates.values()), models.FACT_SCHEMA)

    def dimension(self, name: str) -> DataFrame:
        """``dim_product`` or ``dim_date`` as published."""
        folder = self.published().dimensions.get(name)
        return self._read([folder] if folder else [], DIMENSIONS[name][0](self._read([], models.FACT_SCHEMA)).schema)

    def _publish(self, marts: Marts, staging: str) -> None:
        fs.write_text(self.spark, f"{staging}/_marts", json.dumps(asdict(marts)))
        if not fs.commit(self.spark, staging, f"{self.location}/{marts.number:06d}"):
            raise RuntimeError("another updater has published meanwhile; run this again")

    def _write_dates(self, rows: DataFrame, old: Marts, touched: list[str], staging: str) -> dict[str, str]:
        """Write the fact rows of the dates ``touched``; the folders of all dates afterwards."""
        if "date" not in rows.columns:
            # Rebalancing gives each date few files, and a large one several tasks.
            rows = rows.select("*", _date()).hint("rebalance", F.col("date"))
        rows.write.partitionBy("date").parquet(f"{staging}/fact")
        written = fs.list_names(self.spark, f"{staging}/fact", dirs_only=True)
        kept = {date: folder for date, folder in old.dates.items() if date not in touched}
        return kept | {name.partition("=")[2]: f"{old.number + 1:06d}/fact/{name}" for name in written}

    def update(self, raw: CommitLogTable) -> Marts:
        """Bring the marts up to date with the raw table; returns what is published then."""
        old, source = self.published(), raw.snapshot().number
        if source == old.source:
            return old
        staging = f"{self.location}/_staging-{uuid.uuid4().hex}"
        landed = raw.changes(old.source)
        if self.keyed_only:
            landed = landed.where("event_id is not null")
        models.fact_events(landed).write.parquet(f"{staging}/_added")
        added = self.spark.read.schema(models.FACT_SCHEMA).parquet(f"{staging}/_added")
        touched = [r["date"] for r in added.select(_date()).distinct().collect()]
        if not touched and old.number:
            return old

        known = [old.dates[date] for date in touched if date in old.dates]
        # The added rows are distinct by themselves.
        rows = merged(self._read(known, models.FACT_SCHEMA), added) if known else added
        dates = self._write_dates(rows, old, touched, staging)
        new = Marts(old.number + 1, source, dates, dict(old.dimensions))
        for name, (build, key) in DIMENSIONS.items():
            known = self.dimension(name)
            fresh = build(added).join(known.select(F.col(key).alias("known")), F.col(key).eqNullSafe(F.col("known")), "left_anti")
            if name not in old.dimensions or not fresh.isEmpty():
                known.unionByName(fresh).write.parquet(f"{staging}/{name}")
                new.dimensions[name] = f"{new.number:06d}/{name}"
        self._publish(new, staging)
        fs.remove_made(self.spark, [f"{self.location}/{new.number:06d}/_added"])
        return new

    def erase(self, doomed: DataFrame) -> list[str]:
        """Delete the fact rows of the users ``doomed``, rewriting only the dates that hold any.

        Dimensions hold nothing about users. Returns what ``purge`` does.
        """
        old = self.published()
        doomed = doomed.select("user_key").where("user_key is not null").distinct()
        touched = [r["date"] for r in self.fact().join(doomed, "user_key", "left_semi").select(_date()).distinct().collect()]
        if touched:
            staging = f"{self.location}/_staging-{uuid.uuid4().hex}"
            rows = self._read([old.dates[date] for date in touched], models.FACT_SCHEMA).join(doomed, "user_key", "left_anti")
            dates = self._write_dates(rows, old, touched, staging)
            self._publish(Marts(old.number + 1, old.source, dates, old.dimensions), staging)
        return self.purge()

    def purge(self) -> list[str]:
        """Remove folders that no longer belong to the marts, for readers that have ended.

        Only folders that this process made are removed. The others are returned: their owner
        must remove them.
        """
        marts, folders = self.published(), []
        for number in fs.list_names(self.spark, self.location):
            if number.isdigit():
                folders += [f"{number}/_added", *[f"{number}/{name}" for name in DIMENSIONS]]
                folders += [f"{number}/fact/{date}" for date in fs.list_names(self.spark, f"{self.location}/{number}/fact", dirs_only=True)]
        used = {*marts.dates.values(), *marts.dimensions.values()}
        return fs.remove_made(self.spark, [f"{self.location}/{folder}" for folder in folders if folder not in used])
