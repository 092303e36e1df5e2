"""The event fact in files that each cover few users and few dates.

Users are cut into strips of about equally many rows, and each strip into files by date. A heavy
user gets a strip alone. So one user's rows lie in one strip, and one date's in one file of each.

Layout::

    <path>/rows/strip=<n>/part-*.parquet
    <path>/files/                           each file's least and greatest user and date
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.plans.models import FACT_SCHEMA

# There are at least this many files, so that small tables are cut finely enough too, and
# five times as many strips as files in each.
MIN_FILES = 320
ROWS_PER_FILE = 5_000_000


def _strips(fact: DataFrame, strips: int) -> DataFrame:
    """``fact`` with the number of its user's strip; rows without a user have one of their own."""
    shares = [i / strips for i in range(1, strips)]
    bounds = fact.agg(F.percentile_approx("user_key", shares, 100 * strips)).first()[0] or []
    # A user found at several bounds fills a strip.
    heavy = {a for a, b in zip(bounds, bounds[1:]) if a == b}
    splits = sorted({-math.inf, math.inf, *map(float, bounds), *(u + 1.0 for u in heavy), 0.0})
    users = fact.withColumn("user", F.col("user_key").cast("double"))
    placed = Bucketizer(splits=splits, inputCol="user", outputCol="strip", handleInvalid="keep").transform(users)
    return placed.withColumn("strip", F.col("strip").cast("int")).drop("user")


def write_clustered(fact: DataFrame, path: str) -> None:
    """Store the fact at the new folder ``path``."""
    spark = fact.sparkSession
    files = max(MIN_FILES, fact.count() // ROWS_PER_FILE)
    strips = math.ceil(math.sqrt(5 * files))
    placed = _strips(fact, strips).repartitionByRange(files, "strip", "date_key")
    placed.write.partitionBy("strip").parquet(f"{path}/rows")
    stored = spark.read.schema(FACT_SCHEMA).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file"))
    stored.agg(F.count(F.lit(1)).alias("n"), F.min("user_key").alias("first_user"), F.max("user_key").alias("last_user"),
               F.min("date_key").alias("first_date"), F.max("date_key").alias("last_date")).coalesce(1).write.parquet(f"{path}/files")


def touched_files(spark: SparkSession, path: str, user_key: int | None = None, date_key: dt.date | None = None) -> list[str]:
    """The files that may hold rows of a user, a date, or a user on a date."""
    files = spark.read.parquet(f"{path}/files")
    if user_key is not None:
        files = files.where(F.lit(user_key).between(F.col("first_user"), F.col("last_user")))
    if date_key is not None:
        files = files.where(F.lit(date_key).between(F.col("first_date"), F.col("last_date")))
    return sorted(r["file"] for r in files.select("file").collect())


def read_clustered(spark: SparkSession, path: str, user_key: int | None = None, date_key: dt.date | None = None) -> DataFrame:
    """The stored fact, or the part of one user or date, reading only the files it touches."""
    stored = spark.read.schema(FACT_SCHEMA).parquet(f"{path}/rows").drop("strip")
    if user_key is None and date_key is None:
        return stored
    files = touched_files(spark, path, user_key, date_key)
    found = spark.read.schema(stored.schema).parquet(*files) if files else stored.limit(0)
    if user_key is not None:
        found = found.where(F.col("user_key") == user_key)
    return found if date_key is None else found.where(F.col("date_key") == F.lit(date_key))
