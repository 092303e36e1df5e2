"""The clustered fact: same rows, few files for one user or date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.plans import models
from clickmart.sources.clustered import read_clustered, touched_files, write_clustered

DAY = 86_400_000


@pytest.fixture(scope="module")
def fact(spark):
    """12,000 events of 700 users over 30 days; user 5 has a third of them, some lack user or time."""
    n = F.col("id")
    user = F.when(n % 3 == 0, 5).when(n % 101 == 0, None).otherwise(F.pmod(F.xxhash64("id"), F.lit(700))).cast("int")
    time = F.when(n % 97 != 0, F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(30)) * DAY + n)
    raw = spark.range(12_000).select(n.cast("string").alias("event_id"), user.alias("user_key"), F.lit(1).alias("product_key"),
                                     F.lit("page_view").alias("event_type"), F.lit(0).alias("quantity"), F.lit(0.0).alias("amount"), time.alias("event_ts"))
    return models.fact_events(raw).persist()


def ids(df):
    return sorted(r.event_id for r in df.select("event_id").collect())


def test_clustered_fact_keeps_rows_and_skips_files(spark, fact, scratch):
    path = f"{scratch}/fact"
    write_clustered(fact, path)
    assert ids(read_clustered(spark, path)) == ids(fact) and read_clustered(spark, path).columns == fact.columns
    files = spark.read.parquet(f"{path}/files").count()
    for user in (0, 6, 350, 699):
        assert ids(read_clustered(spark, path, user)) == ids(fact.where(F.col("user_key") == user))
        assert len(touched_files(spark, path, user)) < files / 10
    for date in (dt.date(1970, 1, 1), dt.date(1970, 1, 17)):
        assert ids(read_clustered(spark, path, date_key=date)) == ids(fact.where(F.col("date_key") == F.lit(date)))
        assert len(touched_files(spark, path, date_key=date)) < files / 5
        assert ids(read_clustered(spark, path, 5, date)) == ids(fact.where((F.col("user_key") == 5) & (F.col("date_key") == F.lit(date))))
    # The heavy user's rows are spread over files by date, and their strip holds nobody else.
    assert len(touched_files(spark, path, 5)) > 20 and len(touched_files(spark, path, 5, dt.date(1970, 1, 17))) == 1
    assert read_clustered(spark, path, 10_000).count() == 0


def test_small_tables_can_be_clustered(spark, fact, scratch):
    for n, rows in enumerate([fact.where("user_key = 5 and date_key = '1970-01-02'"), fact.where("user_key is null"), fact.limit(0)]):
        write_clustered(rows, f"{scratch}/{n}")
        assert read_clustered(spark, f"{scratch}/{n}").count() == rows.count()
