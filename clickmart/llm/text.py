"""What the operators share: words as Spark expressions, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import fs
from clickmart.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folder of each table that ``kept`` has written in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Words are separated by a space or the control characters tab to carriage return.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in this block as soon as it has ended.

    That suits queries whose result is stored: nothing reads their shuffles again, and left
    alone they stay on the executors' disks until the driver happens to collect garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read rather than a recomputation,
    and lets later joins see the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(f"{path}/table")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``kept`` returned and that nothing reads any more."""
    for table in tables:
        fs.remove_made(table.sparkSession, [_folders.pop(table)])
