"""The raw event table as a folder of Parquet files with atomic, idempotent appends.

Layout::

    <path>/part-*.parquet            files of the initial load or of table creation
    <path>/<tag>/part-*.parquet      one folder per committed append
    <path>/_staging/<tag>-<uuid>/    appends in progress (hidden from readers)
    <path>/_compacted/<number>/      rewritten rows, with a list of the names they replace

An append is written into a hidden staging folder by the executors and then made
visible by one rename of that folder to ``<path>/<tag>``. The rename is the commit: a
reader sees all of an append or none of it, and an append whose tag already exists is
known to have landed, which makes a retried streaming batch a no-op. Readers list the
folder recursively; names starting with ``_`` or ``.`` are skipped by Spark.

A compaction also becomes visible by one rename. From then on readers take the last
compaction and the appends that it doesn't replace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart import fs
from clickmart.functions.events import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA

ROWS_FILE = "_rows"
REPLACED_FILE = "_replaced"
COMPACTED = "_compacted"


def _appended(spark: SparkSession, path: str) -> list[str]:
    """Names of all appends and initial files, replaced ones included."""
    return [name for name in fs.list_names(spark, path) if not name.startswith(("_", "."))]


def _last_compaction(spark: SparkSession, path: str) -> tuple[str | None, set[str]]:
    """The folder of the last compaction, if any, and the names that it replaces."""
    done = fs.list_names(spark, f"{path}/{COMPACTED}")
    if not done:
        return None, set()
    last = f"{path}/{COMPACTED}/{done[-1]}"
    return last, set(fs.read_text(spark, f"{last}/{REPLACED_FILE}").splitlines())


def live_paths(spark: SparkSession, path: str) -> list[str]:
    """The folders and files that hold the table's rows."""
    last, replaced = _last_compaction(spark, path) if fs.is_folder(spark, path) else (None, set())
    if last is None:
        return [path]
    return [last, *[f"{path}/{name}" for name in _appended(spark, path) if name not in replaced]]


def read_raw_events(spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Full scan of a stored event table with its declared schema, split across tasks."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*live_paths(spark, path))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A stored slice of the topic with the message columns."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


class ParquetEventTable:
    """An append-only event table on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]

    def exists(self) -> bool:
        return fs.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_raw_events(self.spark, self.path, self.schema)

    def stored_keys(self, key: str) -> DataFrame:
        """The key column of every stored row, NULLs left out (they never conflict)."""
        return self.read().select(key).where(F.col(key).isNotNull())

    def ensure(self, batch: DataFrame) -> bool:
        """Create the table with the batch's schema and no rows, if absent.

        Returns True when this call created it. An existing table is left untouched.
        """
        if self.exists():
            return False
        batch.select(*self.columns).limit(0).write.mode("ignore").parquet(self.path)
        return True

    def has_commit(self, tag: str) -> bool:
        return fs.exists(self.spark, f"{self.path}/{tag}")

    def committed_rows(self, tag: str) -> int | None:
        marker = f"{self.path}/{tag}/{ROWS_FILE}"
        if not fs.exists(self.spark, marker):
            return None
        return int(fs.read_text(self.spark, marker).strip())

    def append(self, rows: DataFrame, tag: str | None = None) -> int:
        """Append ``rows`` as one atomic commit named ``tag``; returns the rows written.

        With a tag that has already been committed nothing is written and the stored count
        of that commit is returned. Without a tag every call is a new commit.
        """
        tag = tag or f"load-{uuid.uuid4().hex}"
        if self.has_commit(tag):
            return self.committed_rows(tag) or 0
        staging = f"{self.path}/_staging/{tag}-{uuid.uuid4().hex[:8]}"
        counter = Observation(f"append_{uuid.uuid4().hex[:8]}")
        observed = rows.select(*self.columns).observe(counter, F.count(F.lit(1)).alias("rows"))
        observed.write.parquet(staging)
        written = int(counter.get["rows"])
        fs.write_text(self.spark, f"{staging}/{ROWS_FILE}", str(written))
        if not fs.commit(self.spark, staging, f"{self.path}/{tag}"):
            # Another attempt committed the same tag first; its rows are the landed ones.
            return self.committed_rows(tag) or 0
        return written

    def compact(self, file_bytes: int = 256 << 20) -> None:
        """Rewrite the table's files into fewer ones of about ``file_bytes``, row for row.

        An interrupted run changes nothing. Appends that land meanwhile are kept. Replaced
        files stay on disk for readers that still use them; removing them is up to the owner.
        """
        names = _appended(self.spark, self.path)
        last, replaced = _last_compaction(self.spark, self.path)
        sources = [f"{self.path}/{name}" for name in names if name not in replaced]
        if not sources:
            return
        sources += [last] if last else []
        files = -(-sum(fs.size(self.spark, source) for source in sources) // file_bytes)
        rows = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*sources)
        staging = f"{self.path}/_staging/compact-{uuid.uuid4().hex[:8]}"
        rows.coalesce(max(files, 1)).write.parquet(staging)
        fs.write_text(self.spark, f"{staging}/{REPLACED_FILE}", "\n".join(names))
        fs.mkdirs(self.spark, f"{self.path}/{COMPACTED}")
        number = int(last.rpartition("/")[2]) + 1 if last else 1
        # If another compaction took the number first, its result stands.
        fs.commit(self.spark, staging, f"{self.path}/{COMPACTED}/{number:08d}")


def copy_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the initial files of an event table at ``path``."""
    df.select(*EVENT_COLUMNS).write.mode("errorifexists").parquet(path)
